"""Check that each query expressible in SQL returns the same columns and rows as its DuckDB reference."""

import pytest

from feedweir.queries import (
    ingestion,
    ingestion_sql,
    rejects,
    rejects_sql,
    stations,
    stations_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    validation,
    validation_sql,
)
from tests.helpers import assert_same_rows

REFERENCE_SQL = {
    ingestion.daily_ingest: ingestion_sql.ACCEPTED_READINGS,
    ingestion.daily_ingest_unvalidated: ingestion_sql.CONVERTIBLE_READINGS,
    ingestion.daily_ingest_flat: ingestion_sql.READINGS_IN_BOTH_FORMATS,
    ingestion.daily_ingest_rerun: ingestion_sql.OUTPUT_SIZES_SINCE_1950,
    ingestion.ingest_and_publish_table: ingestion_sql.READINGS_PER_YEAR,
    ingestion.register_daily_table: ingestion_sql.ARCHIVE_OF_1971,
    ingestion.scan_line_files: ingestion_sql.FILE_SIZES,
    validation.parse_lines: validation_sql.ROOT_TYPES,
    validation.route_lines: validation_sql.LINE_STATUSES,
    validation.conform_lines: validation_sql.NONCONFORMING_FIELDS,
    validation.quality_counters: validation_sql.QUALITY_COUNTERS,
    validation.check_required: validation_sql.INCOMPLETE_LINES,
    validation.check_pattern: validation_sql.ID_PATTERN_MATCHES,
    validation.check_bounds: validation_sql.NUMBERS_AT_BOUNDS,
    validation.check_types: validation_sql.WRONG_STATION_TYPES,
    validation.check_object_shape: validation_sql.STATION_SHAPE_VIOLATIONS,
    validation.check_combinators: validation_sql.INCONSISTENT_STATION_REPORTS,
    rejects.validation_reject_log_grouped: rejects_sql.VIOLATIONS_PER_LINE,
    rejects.parse_reject_log: rejects_sql.MALFORMED_LINES,
    rejects.flatten_error_text: rejects_sql.FLAT_ENTRIES,
    rejects.reject_log_summary: rejects_sql.ENTRY_COUNTS,
    rejects.replay_rejects: rejects_sql.REPLAYED_READINGS,
    rejects.repair_lines: rejects_sql.REPAIRED_READINGS,
    rejects.station_reject_rates: rejects_sql.STATION_REJECT_RATES,
    rejects.reject_bursts: rejects_sql.REJECT_BURSTS,
    rejects.misspelt_keys: rejects_sql.MISSPELT_KEYS,
    upkeep.read_year_range: upkeep_sql.SUMMERS_1961_TO_1990,
    upkeep.compact_by_year: upkeep_sql.COMPACTED_YEARS,
    upkeep.evolve_output_schema: upkeep_sql.READINGS_WITH_FLAGS,
    upkeep.reload_years: upkeep_sql.RELOADED_READINGS,
    upkeep.upsert_readings: upkeep_sql.MERGED_READINGS,
    upkeep.reconcile_feed_with_archive: upkeep_sql.FEED_ARCHIVE_RECONCILIATION,
    upkeep.reading_revisions: upkeep_sql.VALUE_HISTORY,
    upkeep.resent_files: upkeep_sql.RESENT_SHARES,
    upkeep.duplicate_readings: upkeep_sql.REPEATED_STATION_DAYS,
    upkeep.revalidate_archive: upkeep_sql.FAILING_STORED_READINGS,
    upkeep.file_quality_gate: upkeep_sql.FILE_SCORES,
    upkeep.unknown_stations: upkeep_sql.UNKNOWN_STATIONS,
    upkeep.load_history: upkeep_sql.COUNTERS_OF_FIVE_LOADS,
    upkeep.maintain_daily_table: upkeep_sql.YEARS_AFTER_EACH_CHANGE,
    streams.stream_text_inbox: streams_sql.READINGS_AND_REJECTS_BY_FILE,
    streams.append_new_files: streams_sql.READINGS_BY_FILE,
    streams.stream_ingest: streams_sql.READINGS_BY_LINE,
    streams.stream_drop_resends: streams_sql.DISTINCT_READINGS,
    streams.stream_upsert_readings: streams_sql.CURRENT_READINGS,
    streams.stream_quality_windows: streams_sql.HOURLY_QUALITY,
    streams.stream_delivery_sessions: streams_sql.DELIVERY_SESSIONS,
    stations.convert_unit_errors: stations_sql.CORRECTED_LEDGER_DAYS,
    stations.warm_and_cold_spells: stations_sql.EXTREME_SPELLS,
    stations.daily_series: stations_sql.STATION_DAYS,
    stations.station_coverage: stations_sql.STATION_COVERAGE,
    stations.fill_short_gaps: stations_sql.SHORT_GAP_ESTIMATES,
    stations.yearly_station_summary: stations_sql.STATION_YEARS,
    stations.spikes_and_flatlines: stations_sql.SENSOR_FAULTS,
    stations.monthly_anomalies: stations_sql.MONTHLY_ANOMALIES,
    stations.gridded_anomalies: stations_sql.GRIDDED_ANOMALIES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    expected = duck.sql(REFERENCE_SQL[query])
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
