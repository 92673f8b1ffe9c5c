"""Check that task count, not task size, scales with row count regardless of the shuffle partition setting."""

import re
from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from feedweir import workspace
from feedweir.climate import series
from feedweir.climate.copies import find_duplicate_stations
from feedweir.operators import skew
from feedweir.plans.compaction import write_one_file_per_partition
from feedweir.queries import stations
from feedweir.session import temporary_settings
from feedweir.sinks.dataset import Dataset
from tests.helpers import (
    READINGS_SCHEMA,
    assert_same_rows,
    list_data_files,
    create_df,
    get_executed_plan,
    collect_rows,
)

STATION_IDS = [f"s{n}" for n in range(6)]
DATES = [date(2000, 1, 1) + timedelta(n) for n in range(400)]
N_TASKS = 24


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", len(STATION_IDS) * len(DATES) // N_TASKS)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Create a directory of synthetic data for a few stations at the same coordinates."""
    folder = tmp_path_factory.mktemp("network")
    rows = [
        (station_id, day.year, day.month, day.day, n + day.day / 8)
        for n, station_id in enumerate(STATION_IDS)
        for day in DATES
    ]
    readings_df = create_df(spark, rows, READINGS_SCHEMA)
    tables = {
        "daily_archive": readings_df,
        "ledger_readings": readings_df,
        "reading_reviews": readings_df.where("day = 1").selectExpr(
            "hash(*) AS review_id", "*", "true AS suspect"
        ),
        "stations": create_df(
            spark,
            [(station_id, 50.0, 8.0) for station_id in STATION_IDS],
            "id STRING, lat DOUBLE, lon DOUBLE",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def shuffles_of(monkeypatch):
    """Return a function mapping shuffle keys to partition counts for a result and its materialized tables."""
    plans, original_write = [], workspace._written

    def capture_plan_and_write(df, folder):
        plans.append(get_executed_plan(df))
        return original_write(df, folder)

    def get_partition_counts(result_df):
        partition_counts = defaultdict(list)
        for keys, num_partitions in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), ",
            "".join(plans) + get_executed_plan(result_df),
        ):
            partition_counts[re.sub(r"#\d+L?", "", keys)].append(int(num_partitions))
        return partition_counts

    monkeypatch.setattr(workspace, "_written", capture_plan_and_write)
    return get_partition_counts


@pytest.mark.parametrize(
    "query",
    [
        stations.warm_and_cold_spells,
        stations.fill_short_gaps,
        stations.spikes_and_flatlines,
        stations.yearly_station_summary,
        stations.convert_unit_errors,
        stations.clipped_value_bounds,
        stations.copied_station_groups,
        stations.daily_series,
        stations.climate_zones,
        stations.yearly_temperature_index,
        stations.monthly_anomalies,
        stations.gridded_anomalies,
        stations.seasonal_station_model,
        stations.station_coverage,
    ],
)
def test_station_day_shuffles_scale_with_reading_count(
    spark, network, shuffles_of, query
):
    assert min(shuffles_of(query(spark, network))["id"]) >= N_TASKS


def test_materialized_days_and_months_are_copartitioned_by_station(
    spark, network, shuffles_of
):
    shuffles = shuffles_of(stations.homogenize_series(spark, network))
    assert [keys for keys in shuffles if keys.startswith("id")] == ["id"]
    assert sum(num_partitions >= N_TASKS for num_partitions in shuffles["id"]) >= 2


def test_cell_and_block_shuffles_scale_with_station_day_count(
    spark, network, shuffles_of
):
    shuffles = shuffles_of(stations.neighbour_check(spark, network))
    assert min(shuffles["cell, obs_date"][0], shuffles["home, obs_date"][0]) >= N_TASKS


def test_review_context_shuffles_scale_with_reading_count(spark, network, shuffles_of):
    shuffles = shuffles_of(stations.suspect_reading_classifier(spark, network))
    assert "id, month" not in shuffles
    assert min(*shuffles["id"], *shuffles["id, obs_date"]) >= N_TASKS


def test_large_year_partitions_are_compacted_by_dedicated_tasks(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "id AS value", "int(IF(id < 2400, 2000 + id % 12, 1900 + id % 40)) AS year"
    )
    target = Dataset(str(tmp_path), df.schema, ("year",))
    write_one_file_per_partition(df, target)
    years_by_task = defaultdict(list)
    for path in list_data_files(tmp_path):
        years_by_task[path.name.split("-")[1]].append(path.parent.name)
    assert all([f"year={year}"] in years_by_task.values() for year in range(2000, 2012))
    assert len(list_data_files(tmp_path)) == 52
    assert_same_rows(target.read(spark), collect_rows(df))


@pytest.fixture(scope="module")
def compact_network(network, tmp_path_factory):
    """Copy the ``network`` reading and station tables, each to one small Parquet file with 100-row row groups."""
    folder = tmp_path_factory.mktemp("compact_network")
    for name in ("daily_archive", "ledger_readings", "stations"):
        pq.write_table(
            pq.read_table(f"{network}/{name}.parquet"),
            folder / f"{name}.parquet",
            row_group_size=100,
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        stations.fill_short_gaps,
        stations.spikes_and_flatlines,
        stations.yearly_station_summary,
        stations.convert_unit_errors,
        stations.clipped_value_bounds,
        stations.copied_station_groups,
        stations.station_shifts,
        stations.daily_series,
        stations.climate_zones,
        stations.yearly_temperature_index,
        stations.monthly_anomalies,
        stations.gridded_anomalies,
        stations.seasonal_station_model,
        stations.station_coverage,
    ],
)
def test_reading_scans_are_split_by_row_count_even_for_small_files(
    spark, compact_network, monkeypatch, query
):
    split_sizes = []

    def capture_split_sizes_and_reduce(df, *args):
        split_sizes.extend(
            size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        return skew.reduce_by(df, *args)

    monkeypatch.setattr(series, "reduce_by", capture_split_sizes_and_reduce)
    query(spark, compact_network)
    assert max(split_sizes) <= len(STATION_IDS) * len(DATES) / 3


def test_split_scan_preserves_rows_and_caller_session_and_settings(
    spark, compact_network
):
    with temporary_settings(
        spark, {"spark.sql.parquet.enableVectorizedReader": "false"}
    ):
        settings = spark.conf.getAll
        daily_df = stations.daily_series(spark, compact_network)
        assert daily_df.sparkSession is spark and spark.conf.getAll == settings
        assert "Batched: false" in get_executed_plan(daily_df)
        assert_same_rows(
            daily_df,
            [
                (station_id, day, n + day.day / 8, 1)
                for n, station_id in enumerate(STATION_IDS)
                for day in DATES
            ],
        )


def test_fingerprint_shuffles_scale_with_station_month_count(
    spark, network, shuffles_of, monkeypatch
):
    daily_df = stations.daily_series(spark, network)
    monkeypatch.setattr(
        skew, "ROWS_PER_TASK", series.station_months(daily_df).count() // N_TASKS
    )
    groups_df = find_duplicate_stations(
        daily_df.union(daily_df.where("id = 's0'").withColumn("id", lit("twin")))
    )
    assert min(shuffles_of(groups_df)["print_high, print_low"]) >= N_TASKS
    assert_same_rows(groups_df, [("s0", "s0", 2), ("twin", "s0", 2)])


@pytest.fixture(scope="module")
def crowded_network(spark, network, tmp_path_factory):
    """Create skewed synthetic data: one station shared by many loggers, with a distinct value per reading."""
    folder = tmp_path_factory.mktemp("crowded_network")
    readings_df = create_df(
        spark,
        [
            ("s0", 2000, 1, 1 + n % 20, n / 64)
            for n in range(len(STATION_IDS) * len(DATES))
        ],
        READINGS_SCHEMA,
    )
    for name in ("daily_archive", "ledger_readings"):
        readings_df.write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{network}/stations.parquet").write.parquet(
        f"{folder}/stations.parquet"
    )
    return str(folder)


@pytest.fixture
def heavy_task_counts(monkeypatch):
    """Treat every station as a hot key and return a function counting the tasks that aggregated each readings table."""
    reduced_dfs = []

    def capture_tasks_and_reduce(df, keys, reduce, sized_like, max_rows):
        def tag_with_partition_id(values_df):
            merged_df = values_df.groupBy("id", "obs_date", "temp").agg(
                F.max("task").alias("task")
            )
            return merged_df.withColumn("task", coalesce("task", spark_partition_id()))

        untagged_df = df.selectExpr("id", "obs_date", "temp", "int(NULL) AS task")
        reduced_dfs.append(
            skew.reduce_by(
                untagged_df, keys, tag_with_partition_id, sized_like, max_rows=1
            )
        )
        return skew.reduce_by(df, keys, reduce, sized_like, max_rows=1)

    monkeypatch.setattr(series, "reduce_by", capture_tasks_and_reduce)
    return lambda: [df.select("task").distinct().count() for df in reduced_dfs]


@pytest.mark.parametrize(
    "query",
    [
        stations.spikes_and_flatlines,
        stations.yearly_station_summary,
        stations.convert_unit_errors,
        stations.clipped_value_bounds,
        stations.daily_series,
        stations.climate_zones,
        stations.yearly_temperature_index,
        stations.monthly_anomalies,
        stations.gridded_anomalies,
        stations.seasonal_station_model,
        stations.station_coverage,
    ],
)
def test_skewed_station_task_count_scales_with_value_count(
    spark, crowded_network, heavy_task_counts, query
):
    query(spark, crowded_network)
    assert min(heavy_task_counts()) >= N_TASKS


def test_skewed_station_aggregation_preserves_daily_values_and_caller_settings(
    spark, crowded_network
):
    settings = spark.conf.getAll
    daily_df = series.aggregate_station_days(
        spark.read.parquet(f"{crowded_network}/daily_archive.parquet"), max_rows=1
    )
    assert spark.conf.getAll == settings
    assert_same_rows(
        daily_df, [("s0", DATES[n], (n + 1190) / 64, 120) for n in range(20)]
    )
