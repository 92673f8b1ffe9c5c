"""Test the physical plan properties that performance at scale depends on."""

from types import SimpleNamespace

import pytest

from feedweir import workspace
from feedweir.operators.route import accepted
from feedweir.queries import (
    inputs,
    rejects,
    stations,
    stored_schemas,
    upkeep,
    validation,
)
from tests.helpers import get_executed_plan


def filtered_readings(spark, data_dir):
    return accepted(inputs.routed_daily_lines(spark, data_dir)).where(
        "year = 1971 AND value > 0"
    )


@pytest.mark.parametrize(
    "query",
    [
        filtered_readings,
        validation.list_violations,
        validation.quality_counters,
        validation.check_required,
        validation.check_bounds,
        validation.check_nested_values,
        rejects.station_reject_rates,
        stored_schemas.schema_change_impact,
        upkeep.reconcile_feed_with_archive,
    ],
)
def test_lines_are_parsed_once_without_python_udfs(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("split(regexp_replace(raw") == 1
    assert plan.count(".parseJson(regexp_replace(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [stations.spikes_and_flatlines, stations.gridded_anomalies, rejects.misspelt_keys],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert not any(
        operator in plan for operator in ("SinglePartition", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [
        stations.station_coverage,
        stations.spikes_and_flatlines,
        stations.monthly_anomalies,
        stations.yearly_station_summary,
        stations.clipped_value_bounds,
        stations.warm_and_cold_spells,
    ],
)
def test_per_station_statistics_use_one_shuffle(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("Exchange") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "ReadSchema: struct<line_id:bigint,raw:string>" in get_executed_plan(
        validation.route_lines(spark, data_dir)
    )
    assert "PushedFilters: [IsNotNull" in get_executed_plan(
        stations.daily_series(spark, data_dir)
    )


def test_sampling_limits_rows_per_reason_before_shuffle(spark, data_dir):
    assert "20, Partial" in get_executed_plan(rejects.sample_rejects(spark, data_dir))


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert workspace.create_scratch_dir(spark, "any").startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "any"
        )
