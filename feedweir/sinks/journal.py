"""Apply changes to a dataset exactly once, without risking data loss.

New files are written to a staging directory in their final layout and then moved into place. If a change is
interrupted between these steps, the next change completes it before reading or writing any data, so all partial
updates to a dataset must go through this module. Requires a single writer and a file system with atomic renames.

Existing data files are never deleted. The previous version of each overwritten partition is archived under
``_journal/replaced``, and a run removes only its own staging directory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedweir import files
from feedweir.sinks.dataset import Dataset


def append_once(
    dataset: Dataset, change_id: str, df: DataFrame, sized_like: DataFrame | None = None
) -> None:
    """Append rows as new files, unless ``change_id`` has already been applied."""

    def stage_files(target: Dataset) -> list[str]:
        target.append(df, sized_like)
        return []

    _apply_once(df.sparkSession, dataset, change_id, stage_files)


def rewrite_once(
    spark: SparkSession,
    dataset: Dataset,
    change_id: str,
    write_fn: Callable[[Dataset], None],
    emptied: Iterable[object] = (),
) -> None:
    """Overwrite the partitions written by ``write_fn``, unless ``change_id`` has already been applied.

    ``write_fn`` receives a staging dataset to write to and may read the existing data. Partitions whose values
    are in ``emptied`` are cleared even if it writes no replacement for them.
    """
    if not dataset.partition_by:
        raise ValueError(f"{dataset.path} has no partitions to rewrite")

    def stage_files(target: Dataset) -> list[str]:
        write_fn(target)
        return [
            *_list_data_entries(spark, target.path),
            *map(dataset.folder_name, emptied),
        ]

    _apply_once(spark, dataset, change_id, stage_files)


def replaced_partitions(dataset: Dataset, change_id: str) -> Dataset:
    """Return the previous versions of the partitions that a rewrite replaced."""
    return replace(dataset, path=journal_folder(dataset, f"replaced/{change_id}"))


def change_count(spark: SparkSession, dataset: Dataset) -> int:
    """Return the number of published changes."""
    return len(files.list_names(spark, journal_folder(dataset, "published")))


def journal_folder(dataset: Dataset, name: str) -> str:
    """Return a path within the journal.

    The journal is stored inside the dataset, hidden from readers, so that overwriting the dataset resets it.
    """
    return f"{dataset.path}/_journal/{name}"


def _apply_once(
    spark: SparkSession,
    dataset: Dataset,
    change_id: str,
    stage_files: Callable[[Dataset], list[str]],
) -> None:
    """Recover interrupted changes, then stage and publish this change unless it is already published.

    ``stage_files`` returns the directory names of the partitions to replace.
    """
    staging_root = journal_folder(dataset, "staged")
    for name in files.list_names(spark, staging_root):
        path = f"{staging_root}/{name}"
        pending_id = name.rpartition("-")[0]
        if files.exists(spark, f"{path}/plan") and not files.exists(
            spark, _published_marker_path(dataset, pending_id)
        ):
            _publish(spark, dataset, pending_id, path)
    if files.exists(spark, _published_marker_path(dataset, change_id)):
        return

    dataset.remember_columns(spark)
    staging_dir = files.UniqueFolder(spark, staging_root, change_id)
    partitions_to_replace = stage_files(
        replace(dataset, path=f"{staging_dir.path}/rows")
    )
    files.write_text_atomic(
        spark, f"{staging_dir.path}/plan", json.dumps(partitions_to_replace)
    )
    _publish(spark, dataset, change_id, staging_dir.path)
    staging_dir.remove()


def _publish(
    spark: SparkSession, dataset: Dataset, change_id: str, staging_path: str
) -> None:
    """Archive the replaced partitions and move the staged files into place.

    Every step is idempotent. The ``cleared`` marker stops a retry from mistaking new partitions for the old
    ones with the same names.
    """
    partitions_to_replace = set(
        json.loads(files.read_text(spark, f"{staging_path}/plan"))
    )
    if partitions_to_replace and not files.exists(spark, f"{staging_path}/cleared"):
        archive_path = replaced_partitions(dataset, change_id).path
        files.make_folder(spark, archive_path)
        names = partitions_to_replace.intersection(
            _list_data_entries(spark, dataset.path)
        )
        files.run_in_parallel(
            lambda name: files.move(
                spark, f"{dataset.path}/{name}", f"{archive_path}/{name}"
            ),
            names,
        )
        files.write_text(spark, f"{staging_path}/cleared")

    def publish_entry(name: str) -> None:
        source = f"{staging_path}/rows/{name}"
        target = f"{dataset.path}/{name}"
        if files.exists(spark, target):
            for child in _list_data_entries(spark, source):
                publish_entry(f"{name}/{child}")
        else:
            files.move(spark, source, target)

    files.run_in_parallel(
        publish_entry, _list_data_entries(spark, f"{staging_path}/rows")
    )
    files.write_text(spark, _published_marker_path(dataset, change_id))


def _list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if "=" in name or name[0] not in "._"
    ]


def _published_marker_path(dataset: Dataset, change_id: str) -> str:
    return journal_folder(dataset, f"published/{change_id}")
