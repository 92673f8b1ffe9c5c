"""Near-duplicate clustering using ProbMinHash signatures, LSH banding, exact verification and connected components.

Candidate pairs are never materialized as rows. Identical texts collapse into one node. Buckets with the same
smallest node (the leader) form one group. A single task verifies the group's texts and emits only the edges needed
to connect the matches.

Oversized groups are split into blocks, and the group's most central text (the hub) is replicated to every block,
which merges large sets of near duplicates. For texts outside the hub's cluster, two exact bounds prune nearly all
candidates in linear time. The rest are compared, block by block, with every text in the group within those bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedweir.llm import corpus, ragged
from feedweir.llm.batches import map_chunks, map_column, map_groups
from feedweir.llm.corpus import salted_join
from feedweir.llm.probminhash import ShingleSets, band_keys
from feedweir.llm.shared_weight import shared_weights
from feedweir.operators.components import links_to_roots
from feedweir.operators.skew import join_large
from feedweir.session import shuffle_partitions
from feedweir.workspace import StagingTables, materialize

# Allows for floating-point error when a similarity is exactly at the threshold.
_TOLERANCE = 1e-9

# Texts are binned into logarithmic size levels. Sizes in one level are within this factor of each other.
_LEVEL_RATIO = 1.05

# Replication is spread across tasks when a text must be compared with more blocks than this.
_COPIES_PER_ROW = 1024


@dataclass(frozen=True)
class NearDedupSettings:
    """Texts are near duplicates if the similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    The default banding has a false negative rate of 1 in 20,000 at similarity 0.8 and 1 in 2 million at 0.85.
    A block holds about ``block_texts`` texts or ``block_bytes`` of text; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    block_texts: int = 128
    block_bytes: int = 2 * 1024 * 1024

    @property
    def lowest_similarity(self) -> float:
        return self.threshold - _TOLERANCE

    @property
    def spare_odds(self) -> float:
        """Upper bound on the summed odds (unshared weight / shared weight) of two near duplicates."""
        return 1 / self.lowest_similarity - 1


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near duplicates and add ``class_id``, ``class_size`` and ``is_representative``.

    A cluster is a connected component of verified matches. ``class_id`` is its smallest ``doc_id``, or null if it
    has none. The document with that id is the representative, with ties broken by text hash. Duplicate rows get
    identical results. Texts with no words, including nulls, form a single cluster.
    """
    clusters = _cluster_distinct_texts(docs, settings)
    wrapped = corpus.wrap_rows(docs, corpus.document_id(), corpus.text_digest())
    output_columns = {
        "class_id": col("class_id"),
        "class_size": col("class_size"),
        "is_representative": struct("id", "digest") == col("representative"),
    }
    return corpus.unwrap_rows(
        salted_join(wrapped, clusters, ["digest"]), output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep exactly one unchanged representative row per cluster, even if that row has exact duplicates."""
    representative_digests = (
        _cluster_distinct_texts(docs, settings)
        .where("digest = representative.digest")
        .select("digest")
    )
    wrapped = corpus.wrap_rows(docs, corpus.document_id(), corpus.text_digest())
    distinct_docs = wrapped.groupBy("digest").agg(min_by("row", "id").alias("row"))
    return join_large(distinct_docs, representative_digests, ["digest"], "semi").select(
        "row.*"
    )


def _cluster_distinct_texts(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``n_rows`` and cluster id, size and representative."""
    with StagingTables() as staging:
        nodes = staging.store(_sketch_distinct_texts(docs, settings))
        roots = _find_cluster_roots(docs, nodes, settings, staging)
        labelled = _with_cluster_labels(nodes.drop("bands"), roots)
        clusters = staging.store(
            labelled.groupBy("label").agg(
                F.count("*").alias("n_rows"),
                F.min("doc_id").alias("class_id"),
                F.sum("n_copies").alias("class_size"),
                F.min(struct(corpus.document_id(), "digest")).alias("representative"),
            )
        )
        texts = salted_join(
            labelled.select("label", "digest", "n_copies"), clusters, ["label"]
        )
        return materialize(texts.withColumnRenamed("n_copies", "n_rows").drop("label"))


def _sketch_distinct_texts(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each distinct text's node id, ``_compute_sketches`` fields and ``load`` (fraction of a block used)."""
    text = corpus.sanitized_text()
    load = greatest(
        octet_length(text) / settings.block_bytes, lit(1 / settings.block_texts)
    )
    sketch = map_column(
        text,
        partial(_compute_sketches, settings=settings),
        "bands array<long>, weight double, size double",
    )
    return (
        docs.select(
            col("doc_id").cast("long"),
            corpus.text_digest(),
            least(load, lit(0.5)),
            sketch,
        )
        .toDF("doc_id", "digest", "load", "sketch")
        .groupBy("digest")
        .agg(F.min("doc_id"), F.count("*"), first("load"), first("sketch"))
        .toDF("digest", "doc_id", "n_copies", "load", "sketch")
        .selectExpr(
            "* EXCEPT (sketch)", "sketch.*", "monotonically_increasing_id() AS node"
        )
    )


def _find_cluster_roots(
    docs: DataFrame,
    nodes: DataFrame,
    settings: NearDedupSettings,
    staging: StagingTables,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its cluster."""
    members = _assign_bucket_leaders(nodes, staging)
    size_aggs = [F.count("*").alias("n_rows"), ceil(F.sum("load")).alias("n_blocks")]
    groups = staging.store(
        members.groupBy("leader").agg(
            *size_aggs, max_by("node", "company").alias("hub")
        )
    )
    candidates = join_large(
        nodes.select("node", "digest", "weight", "size"), members, ["node"], "semi"
    )
    distinct_texts = docs.groupBy(corpus.text_digest()).agg(
        first(corpus.sanitized_text()).alias("text")
    )
    texts = staging.store(
        join_large(distinct_texts, candidates, ["digest"]).drop("digest")
    )

    members = join_large(salted_join(members, groups, ["leader"]), texts, ["node"])
    n_blocks = col("n_blocks")
    hubs = _replicate_rows(
        join_large(groups.withColumnRenamed("hub", "node"), texts, ["node"]),
        n_blocks,
        "meeting",
    )
    non_hubs = members.where("node != hub").withColumn("meeting", _block_id(n_blocks))
    block_assignments = non_hubs.unionByName(
        hubs, allowMissingColumns=True
    ).withColumnRenamed("node", "label")
    roots = links_to_roots(_verify_candidates(block_assignments, settings))
    if groups.where("n_blocks > 1").isEmpty():
        return roots

    size_level = floor(log(_LEVEL_RATIO, greatest("size", lit(1.0))))
    split_members = staging.store(
        _with_cluster_labels(members.where("n_blocks > 1"), roots)
        .withColumn("level", size_level)
        .drop("text")
    )
    unresolved = _find_unresolved_candidates(split_members, texts, settings, staging)
    if unresolved.isEmpty():
        return roots
    return links_to_roots(
        roots.union(
            _verify_candidates(
                _seats_across_blocks(unresolved, split_members, texts, staging),
                settings,
            )
        )
    )


def _assign_bucket_leaders(nodes: DataFrame, staging: StagingTables) -> DataFrame:
    """Map nodes to the ``leader`` of each shared bucket. ``company``, their total bucket size, measures centrality."""
    node_buckets = nodes.select("node", "load", explode("bands").alias("bucket"))
    buckets = staging.store(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("n_rows"), F.min("node").alias("leader"))
        .where("n_rows > 1")
    )
    return staging.store(
        salted_join(
            node_buckets, buckets.withColumn("company", col("n_rows")), ["bucket"]
        )
        .groupBy("node", "load")
        .agg(F.sum("company").alias("company"), collect_set("leader").alias("leader"))
        .withColumn("leader", explode("leader"))
    )


def _find_unresolved_candidates(
    members: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
    staging: StagingTables,
) -> DataFrame:
    """Return members outside their hub's cluster, with one row per ``level`` that may still hold a near duplicate.

    Let w be a text's weight and s the fraction of w from shingles that also occur in another cluster. Its similarity
    to any text in another cluster is at most s, which prunes texts that only share a passage. Its near duplicates
    have a size of at most ``w * (s * (2 + spare_odds) - 1)``, which prunes copies with slightly too many edits.
    """
    level_stats = members.groupBy("leader", "level").agg(
        F.count("*").alias("n_members"),
        F.sum("load").alias("load"),
        F.min("size").alias("smallest"),
        expr("max(IF(node = hub, label, NULL)) AS hub_label"),
    )
    groups = staging.store(
        level_stats.groupBy("leader").agg(
            F.sum("n_members").alias("n_rows"),
            F.max("hub_label").alias("hub_label"),
            expr(
                "collect_list(struct(level, smallest, n_members, ceil(load) AS n_level_blocks)) AS levels"
            ),
        )
    )
    candidates = staging.store(
        salted_join(members.drop("level"), groups, ["leader"]).where(
            "label != hub_label"
        )
    )
    if candidates.isEmpty():
        return candidates

    flagged_nodes = members.selectExpr("node", "label", "false AS asks").union(
        candidates.selectExpr("node", "label", "true")
    )
    nodes = flagged_nodes.groupBy("node").agg(
        F.min("label").alias("label"), F.max("asks").alias("is_asked")
    )
    (n_blocks,) = members.agg(ceil(F.sum("load"))).first()
    shared_fractions = shared_weights(
        join_large(texts, nodes, ["node"]), settings.shingle_words, n_ranges=n_blocks
    )
    max_size = col("weight") * (col("share") * (2 + settings.spare_odds) - 1)
    return staging.store(
        join_large(
            candidates,
            shared_fractions.where(col("share") >= settings.lowest_similarity),
            ["node"],
        ).select(
            "leader",
            "node",
            "label",
            "load",
            inline(F.filter("levels", lambda level: level["smallest"] <= max_size)),
        )
    )


def _seats_across_blocks(
    unresolved: DataFrame, members: DataFrame, texts: DataFrame, staging: StagingTables
) -> DataFrame:
    """Pair every block of unresolved candidates for a size level with every block of members in that level."""
    level_keys = ["leader", "level"]
    member_columns = ["node", "label", "load"]
    level_stats = unresolved.groupBy(*level_keys, "n_level_blocks").agg(
        (F.count("*") + F.max("n_members")).alias("n_rows"),
        ceil(F.sum("load")).alias("n_asking_blocks"),
    )
    both_sides = unresolved.selectExpr(
        *level_keys, *member_columns, "true AS asks"
    ).union(members.selectExpr(*level_keys, *member_columns, "false"))
    block_assignments = join_large(
        salted_join(both_sides, staging.store(level_stats), level_keys), texts, ["node"]
    )
    block_assignments = block_assignments.withColumn(
        "own", _block_id(expr("IF(asks, n_asking_blocks, n_level_blocks)"))
    )
    replicated = _replicate_rows(
        block_assignments, expr("IF(asks, n_level_blocks, n_asking_blocks)"), "other"
    )
    return replicated.withColumn(
        "meeting",
        expr("IF(asks, xxhash64(level, own, other), xxhash64(level, other, own))"),
    )


def _replicate_rows(df: DataFrame, count: Column, number: str) -> DataFrame:
    """Replicate each row ``count`` times, adding a zero-based replica index in the column named by ``number``."""
    return (
        df.withColumn(
            "first", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_ROW)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "node", "first")
        .withColumn(
            number,
            explode(
                sequence("first", least(col("first") + _COPIES_PER_ROW, count) - 1)
            ),
        )
    )


def _verify_candidates(
    block_assignments: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compare texts grouped by ``leader`` and ``meeting``, and return edges linking the labels of similar texts."""
    group_keys = ["leader", "meeting"]
    link_texts = partial(_link_similar_texts, settings=settings)
    return map_groups(
        block_assignments.select(*group_keys, "label", "text"),
        group_keys,
        link_texts,
        "node long, root long",
    )


def _with_cluster_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        join_large(nodes, roots, ["node"], "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "node"), n_blocks)


def _compute_sketches(texts: pa.Array, settings: NearDedupSettings) -> pa.Array:
    """Compute LSH ``bands``, ``weight`` and ``size``: the shingle count minus part of the weight added by repeats."""
    shingle_sets = ShingleSets.of(texts, settings.shingle_words)
    keys = band_keys(
        shingle_sets.signatures(settings.n_bands * settings.band_size), settings.n_bands
    )
    bands = pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, settings.n_bands), keys.ravel()
    )
    counts = np.diff(shingle_sets.offsets)
    sizes = counts - settings.spare_odds * (shingle_sets.totals - counts)
    return pa.StructArray.from_arrays(
        [bands, shingle_sets.totals, sizes], ["bands", "weight", "size"]
    )


def _link_similar_texts(
    chunk: pa.RecordBatch, group_offsets: np.ndarray, settings: NearDedupSettings
) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(chunk["text"], settings.shingle_words)
    labels = chunk["label"].to_numpy()
    merged_labels = np.concatenate(
        [
            _merge_similar(shingle_sets.part(start, end), labels[start:end], settings)
            for start, end in pairwise(group_offsets)
        ]
    )
    return pa.record_batch({"node": labels, "root": merged_labels}).filter(
        labels != merged_labels
    )


def _merge_similar(
    shingle_sets: ShingleSets, labels: np.ndarray, settings: NearDedupSettings
) -> np.ndarray:
    """Assign each text the smallest label in its connected component, skipping pairs that are already connected."""
    labels = labels.copy()
    odds = shingle_sets.private_odds()
    # Process the most central texts first, since they produce the most merges.
    order = np.argsort(odds, kind="stable")
    order = order[odds[order] <= settings.spare_odds]
    for n_processed, text_index in enumerate(order[:-1], 1):
        candidates = order[n_processed:]
        candidates = candidates[
            (labels[candidates] != labels[text_index])
            & (odds[candidates] + odds[text_index] <= settings.spare_odds)
        ]
        if len(candidates):
            matches = candidates[
                shingle_sets.similarities(text_index, candidates)
                >= settings.lowest_similarity
            ]
            labels_to_merge = np.append(labels[matches], labels[text_index])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
