"""DuckDB reference SQL for the expected results of the ``stations`` queries."""

_DAYS = """
WITH RECURSIVE days AS MATERIALIZED (
    SELECT id, try(make_date(year, month, day)) AS obs_date, avg(DISTINCT value::DOUBLE) AS temp, count(*) AS readings
    FROM daily_archive
    WHERE year BETWEEN 1900 AND 9999 AND value BETWEEN -90 AND 60 AND obs_date IS NOT NULL
    GROUP BY id, obs_date
),
months AS (
    SELECT id, year(obs_date)::INT AS year, month(obs_date)::INT AS month, count(*)::INT AS day_count,
        avg(temp) AS mean_temp
    FROM days GROUP BY ALL HAVING count(*) >= 20
),
anomalies AS (
    SELECT *, IF(count(*) OVER same > 1, avg(mean_temp) OVER same, NULL) AS normal_temp,
        mean_temp - normal_temp AS anomaly
    FROM months WINDOW same AS (PARTITION BY id, month)
),
placed AS (FROM stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"""

STATION_DAYS = f"{_DAYS} FROM days"

STATION_COVERAGE = f"""{_DAYS},
gaps AS (SELECT *, (lead(obs_date) OVER (PARTITION BY id ORDER BY obs_date) - obs_date - 1)::INT AS gap FROM days)
SELECT id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS day_count,
    day_count / (last_date - first_date + 1) AS completeness, count(*) FILTER (gap > 0) AS gap_count,
    coalesce(max(gap), 0) AS longest_gap,
    first(obs_date + 1 ORDER BY gap DESC, obs_date) FILTER (gap > 0) AS longest_gap_start
FROM gaps GROUP BY id
"""

SHORT_GAP_ESTIMATES = f"""{_DAYS},
absent AS (
    FROM (SELECT DISTINCT id, obs_date + unnest([1, 2, 3]) AS obs_date FROM days) ANTI JOIN days USING (id, obs_date)
)
SELECT absent.id, absent.obs_date,
    (earlier.temp * (later.obs_date - absent.obs_date) + later.temp * (absent.obs_date - earlier.obs_date))
        / (later.obs_date - earlier.obs_date) AS estimate,
    (later.obs_date - earlier.obs_date - 1)::INT AS gap_length
FROM absent
ASOF JOIN days earlier ON absent.id = earlier.id AND absent.obs_date > earlier.obs_date
ASOF JOIN days later ON absent.id = later.id AND absent.obs_date < later.obs_date
WHERE gap_length <= 3
"""

STATION_YEARS = f"""{_DAYS}
SELECT id, year(obs_date)::INT AS year, count(*)::INT AS day_count, avg(temp) AS mean_temp, min(temp) AS min_temp,
    first(obs_date ORDER BY temp, obs_date) AS coldest_date, max(temp) AS max_temp,
    first(obs_date ORDER BY temp DESC, obs_date) AS warmest_date, (count(*) FILTER (temp < 0))::INT AS freezing_days
FROM days GROUP BY ALL
"""

SENSOR_FAULTS = f"""{_DAYS},
runs AS (SELECT *, obs_date - (row_number() OVER (PARTITION BY id, temp ORDER BY obs_date))::INT AS run FROM days)
SELECT id, obs_date, temp, 'flatline' AS fault FROM runs QUALIFY count(*) OVER (PARTITION BY id, temp, run) >= 5
UNION ALL
SELECT own.id, own.obs_date, own.temp, 'spike'
FROM days own
JOIN days earlier ON earlier.id = own.id AND earlier.obs_date = own.obs_date - 1
JOIN days later ON later.id = own.id AND later.obs_date = own.obs_date + 1
WHERE own.temp - earlier.temp > 10 AND own.temp - later.temp > 10
    OR earlier.temp - own.temp > 10 AND later.temp - own.temp > 10
"""

MONTHLY_ANOMALIES = f"{_DAYS} FROM anomalies"

GRIDDED_ANOMALIES = f"""{_DAYS}
SELECT IF(lat = 90, 85, floor(lat / 5) * 5)::INT AS cell_lat, IF(lon = 180, -180, floor(lon / 5) * 5)::INT AS cell_lon,
    year, month, count(*) AS stations, avg(anomaly) AS mean_anomaly
FROM anomalies JOIN placed USING (id) WHERE anomaly IS NOT NULL GROUP BY ALL
"""

CORRECTED_LEDGER_DAYS = f"""
WITH normals AS (SELECT id, month(obs_date) AS month, median(temp) AS normal FROM ({STATION_DAYS}) GROUP BY ALL),
typed AS (
    SELECT id, month, try(make_date(year, month, day)) AS obs_date, avg(DISTINCT value::DOUBLE) AS temp
    FROM ledger_readings WHERE year BETWEEN 1900 AND 9999 AND value BETWEEN -130 AND 140 AND obs_date IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY obs_date) AS nth
    FROM typed LEFT JOIN normals USING (id, month)
),
high AS (
    SELECT *, nth - row_number() OVER (PARTITION BY id ORDER BY obs_date) AS run
    FROM numbered WHERE temp - normal > 10 + 1e-9
),
stretches AS (
    SELECT id, run, min(obs_date) AS first_date, max(obs_date) AS last_date,
        avg(abs((temp - 32) / 1.8e0 - normal)) AS as_fahrenheit, avg(abs(temp + normal)) AS as_negative,
        min(temp) >= -1e-9 AND as_negative < as_fahrenheit - 1e-9 AS lost_sign
    FROM high GROUP BY id, run HAVING count(*) >= 3
)
SELECT id, obs_date, temp, IF(lost_sign, 'sign', 'fahrenheit') AS fault,
    IF(lost_sign, -temp, (temp - 32) / 1.8e0) AS corrected_temp, first_date, last_date
FROM high JOIN stretches USING (id, run) WHERE IF(lost_sign, as_negative, as_fahrenheit) <= 5 + 1e-9
"""

EXTREME_SPELLS = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY id, month(obs_date)) AS n, CASE
        WHEN 10 * (rank() OVER (PARTITION BY id, month(obs_date) ORDER BY temp) - 1) >= 9 * n THEN 'warm'
        WHEN 10 * (rank() OVER (PARTITION BY id, month(obs_date) ORDER BY temp DESC) - 1) >= 9 * n THEN 'cold'
    END AS kind
    FROM ({STATION_DAYS})
)
SELECT id, min(obs_date) AS first_date, max(obs_date) AS last_date, kind, count(*)::INT AS day_count,
    IF(kind = 'warm', max(temp), min(temp)) AS peak_temp
FROM (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY id, kind ORDER BY obs_date))::INT AS run
    FROM ranked WHERE n >= 50 AND kind IS NOT NULL
)
GROUP BY id, kind, run HAVING count(*) >= 3
"""
