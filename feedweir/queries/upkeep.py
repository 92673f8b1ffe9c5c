"""Dataset maintenance queries: reads, compaction, updates and quality gates."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, when

from feedweir.climate.series import has_invalid_day, has_plausible_value
from feedweir.operators import sketches, versions
from feedweir.operators.route import accepted
from feedweir.operators.skew import GroupSizes, join_large
from feedweir.plans import compaction, gates, updates
from feedweir.plans.incremental import load_new_files
from feedweir.plans.recovery import replay_history
from feedweir.queries import inputs
from feedweir.queries.inputs import STATION_DAY
from feedweir.schemas import Feed, bundled_path
from feedweir.sinks.catalog import attach_all_partitions, register_table
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.line_files import restore_files
from feedweir.sources.tables import read_table, repartition_if_underpartitioned
from feedweir.workspace import materialize, create_scratch_dir, staged


def preview_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read five records directly from the stored dataset, scanning as few files as possible."""
    return (
        inputs.store_archive(spark, data_dir, inputs.new_output(spark))
        .read(spark)
        .limit(5)
    )


def read_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read June to August of 1961 to 1990, using partition pruning to skip other years."""
    stored_df = inputs.store_archive(spark, data_dir, inputs.new_output(spark)).read(
        spark
    )
    return stored_df.where("year BETWEEN 1961 AND 1990 AND month BETWEEN 6 AND 8")


def compact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive to one file per year and count the files, readings and stations in each partition."""
    target = inputs.new_output(spark).dataset(inputs.daily_feed(spark).record)
    compaction.write_one_file_per_partition(
        inputs.read_archive(spark, data_dir), target
    )
    return (
        compaction.with_file_names(spark, target)
        .groupBy("year", "file_name", "id")
        .count()
        .groupBy("year")
        .agg(
            expr("int(count(DISTINCT file_name))").alias("file_count"),
            F.sum("count").alias("readings"),
            count_distinct("id").alias("stations"),
        )
    )


def rebalance_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive with skewed year partitions split across files, and report file statistics per year."""
    target = inputs.new_output(spark).dataset(inputs.daily_feed(spark).record)
    compaction.write_balanced_files(inputs.read_archive(spark, data_dir), target)
    return (
        compaction.with_file_names(spark, target)
        .groupBy("year", "file_name")
        .count()
        .groupBy("year")
        .agg(
            F.sum("count").alias("readings"),
            expr("int(count(*))").alias("file_count"),
            F.max("count").alias("largest_file"),
        )
    )


def evolve_output_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the archive with new ``flag`` and ``estimated`` columns and return the combined dataset."""
    output = inputs.new_output(spark)
    inputs.store_archive(spark, data_dir, output)
    evolved_feed = Feed.load(
        spark, bundled_path("daily_flagged.avsc"), inputs.DAILY_SCHEMA
    )
    updates.append_lines(inputs.daily_lines(spark, data_dir), evolved_feed, output)
    return output.dataset(evolved_feed.record).read(spark)


def reload_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 1971 and 2024 partitions from the feed and return the full dataset."""
    output = inputs.new_output(spark)
    dataset = inputs.store_archive(spark, data_dir, output)
    updates.reload_partitions(
        inputs.daily_lines(spark, data_dir),
        inputs.daily_feed(spark),
        output,
        [1971, 2024],
    )
    return dataset.read(spark)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, keeping the latest arrival per station and day, and return the merged dataset."""
    output = inputs.new_output(spark)
    inputs.store_archive(spark, data_dir, output)
    merged = updates.merge_lines(
        inputs.daily_lines(spark, data_dir),
        inputs.daily_feed(spark),
        output,
        STATION_DAY,
        label_files=True,
    )
    return merged.read(spark)


def maintain_daily_table(
    spark: SparkSession, data_dir: str, table: str = "scratch_maintained_readings"
) -> DataFrame:
    """Return an external table's yearly statistics after each stage: initial load, append, merge and compaction."""
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    inbox = create_scratch_dir(spark, "inbox")
    before_cutoff_df, after_cutoff_df = inputs.split_lines_by_cutoff(spark, data_dir)
    dataset = output.dataset(feed.record)
    restore_files(before_cutoff_df, inbox)
    register_table(spark, table, dataset)
    stage_stats = []

    def compact() -> None:
        sizes = GroupSizes.of(stage_stats[-1], dataset.partition_by, weight="readings")
        compaction.compact_in_place(
            spark,
            dataset,
            partial(compaction.write_one_file_per_partition, sizes=sizes),
        )

    stages = {
        "stored": lambda: inputs.store_archive(spark, data_dir, output),
        "appended": lambda: load_new_files(spark, inbox, feed, output),
        "merged": lambda: updates.merge_lines(
            repartition_if_underpartitioned(after_cutoff_df, "line_id"),
            feed,
            output,
            STATION_DAY,
        ),
        "compacted": compact,
    }
    for stage, run_stage in stages.items():
        run_stage()
        attach_all_partitions(spark, table, dataset)
        grouped_by_year = spark.table(table).groupBy(lit(stage).alias("stage"), "year")
        mean = avg(when(has_plausible_value(), col("value").cast("double"))).alias(
            "mean_value"
        )
        stage_stats.append(
            materialize(
                grouped_by_year.agg(
                    count("*").alias("readings"), count_distinct("id"), mean
                )
            )
        )
    return reduce(DataFrame.union, stage_stats).toDF(
        "stage", "year", "readings", "stations", "mean_value"
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three appends, a file quality gate and a reject replay, and return their shared load history."""
    feed = inputs.daily_feed(spark)
    inbox = create_scratch_dir(spark, "inbox")
    history_dir = create_scratch_dir(spark, "history")
    append_output, gate_output, replay_output = (
        replace(inputs.new_output(spark), history_path=history_dir) for _ in range(3)
    )
    for lines_df in inputs.split_lines_by_cutoff(spark, data_dir):
        restore_files(lines_df, inbox)
        load_new_files(spark, inbox, feed, append_output)
    load_new_files(spark, inbox, feed, append_output)
    gates.gate_files(
        inputs.daily_lines(spark, data_dir), feed, gate_output, run_name="gate"
    )
    relaxed_feed = Feed.load(
        spark, inputs.DAILY_RECORD, inputs.daily_schema_since(spark, 1850)
    )
    replay_history(
        read_table(spark, data_dir, "reject_log"),
        relaxed_feed,
        replay_output,
        run_name="replay",
    )
    return replay_output.history.read(spark).drop("ended_at")


def reconcile_feed_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station days per year that a merge would insert, leave untouched, confirm or update."""
    accepted_df = accepted(inputs.routed_daily_lines(spark, data_dir))
    return versions.reconcile(
        accepted_df, inputs.read_archive(spark, data_dir), STATION_DAY, "year"
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the value history of each station day in the feed, with each version's validity period."""
    with staged(
        accepted(inputs.routed_daily_lines(spark, data_dir), *versions.ARRIVAL_ORDER)
    ) as readings_df:
        history_df = versions.value_history(readings_df, STATION_DAY)
        dataset = Dataset(
            f"{create_scratch_dir(spark, 'output')}/history",
            history_df.schema,
            ("year",),
        )
        dataset.replace(history_df, sized_like=readings_df)
    return dataset.read(spark)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each file duplicates earlier files, to find senders that resend whole deliveries."""
    return versions.count_resends_per_file(inputs.routed_daily_lines(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station days in the archive, distinguishing exact duplicates from conflicting values."""
    return versions.find_duplicate_keys(
        inputs.read_archive(spark, data_dir), STATION_DAY
    )


def revalidate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored readings for daily schema violations and invalid dates, and return the quarantined rows."""
    archive_df = inputs.read_archive(spark, data_dir)
    feed = inputs.daily_feed(spark)
    gate_result = gates.gate_stored_rows(
        archive_df, feed, inputs.new_output(spark), {"day": has_invalid_day()}
    )
    return gate_result.quarantine.read(spark)


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file quality gate and return each source file's score and number of published readings."""
    lines_df = inputs.daily_lines(spark, data_dir)
    feed = inputs.daily_feed(spark)
    scores_df, gate_result = gates.gate_files(lines_df, feed, inputs.new_output(spark))
    published_counts_df = (
        gate_result.published.read(spark)
        .groupBy("source_file")
        .agg(count("*").alias("published"))
    )
    return join_large(scores_df, published_counts_df, ["source_file"], "left").fillna(
        {"published": 0}
    )


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stations whose valid readings were quarantined because their id is not in the stations table."""
    lines_df = inputs.daily_lines(spark, data_dir)
    stations_df = read_table(spark, data_dir, "stations")
    gate_result = gates.gate_unknown_keys(
        lines_df, inputs.daily_feed(spark), inputs.new_output(spark), stations_df, "id"
    )
    return (
        gate_result.quarantine.read(spark)
        .groupBy("id")
        .agg(
            count("*").alias("readings"),
            count_distinct("source_file").alias("file_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("landed_at").alias("first_seen"),
        )
    )


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station days, per year and overall, from stored yearly sketches."""
    archive_df = inputs.read_archive(spark, data_dir)
    sketches_df = sketches.distinct_summaries(
        archive_df, "year", stations=["id"], station_days=STATION_DAY
    )
    dataset = Dataset(
        f"{create_scratch_dir(spark, 'output')}/summaries", sketches_df.schema
    )
    dataset.replace(sketches_df)
    return sketches.estimate_distinct(dataset.read(spark), "year").withColumnRenamed(
        "row_count", "readings"
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of accepted temperatures per calendar month to help tighten validation bounds."""
    readings_df = accepted(inputs.routed_daily_lines(spark, data_dir))
    percentiles_df = sketches.estimate_percentiles(
        readings_df, "month", "value", [1, 5, 25, 50, 75, 95, 99]
    )
    return percentiles_df.withColumnRenamed("row_count", "readings")
