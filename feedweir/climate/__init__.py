"""Quality control and analysis of stored temperature readings.

Most functions take *station days* (one row per station and date) from ``series.aggregate_station_days``.
Raw readings per key are unbounded, but the years 1900 to 9999 limit a station to fewer than three
million days and at most 97,200 months. This bound makes per-station windows and arrays safe.
"""
