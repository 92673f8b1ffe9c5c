"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedweir.llm import corpus, ragged
from feedweir.llm.batches import iter_chunks, map_column, map_tasks

UNDETERMINED = "und"

# Cap on languages times buckets. Limits the size of the counts collected in training and of the broadcast matrix.
MAX_MODEL_CELLS = 1 << 24

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``max_order`` characters from lowercased text padded with a space at each end."""

    max_order: int = 3
    bucket_bits: int = 16

    @property
    def n_buckets(self) -> int:
        return 1 << self.bucket_bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield one sparse matrix per n-gram order, as bucket indices and row offsets.

        N-grams that cross a text boundary are assigned to the sentinel bucket ``n_buckets``.
        """
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
        offsets = ragged.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            str(ragged.flat_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        hashes = np.ones(len(code_points), np.uint32)
        for order in range(1, self.max_order + 1):
            hashes = (hashes + np.roll(code_points, 1 - order)) * _HASH_MULTIPLIER
            buckets = (hashes >> (32 - self.bucket_bits)).astype(np.intp)
            buckets[(offsets[1:, None] - np.arange(1, order)) % len(buckets)] = (
                self.n_buckets
            )
            yield buckets, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` is a language-by-bucket matrix whose sentinel column is zero."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language (rows) for each text (columns)."""
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for buckets, offsets in self.hasher.sparse_rows(texts):
            for score, weights in zip(scores, self.log_probabilities):
                score += np.add.reduceat(weights.take(buckets), offsets[:-1])
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the n-gram counts of all rows with a non-null text and label. Duplicate rows count separately.

    Each task pre-aggregates its texts, so only counts per language and bucket are shuffled.
    """
    labelled = docs.where(col("text").isNotNull() & col(label_col).isNotNull()).select(
        col(label_col).cast("string").alias("language"),
        corpus.sanitized_text().alias("text"),
    )
    max_languages = MAX_MODEL_CELLS // hasher.n_buckets
    doc_counts = dict(
        labelled.groupBy("language")
        .count()
        .orderBy("language")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{label_col} has more than {max_languages} values; use fewer buckets"
        )

    count_ngrams = partial(_count_ngrams, hasher=hasher, languages=list(doc_counts))
    partial_counts = map_tasks(labelled, count_ngrams, "cell long, n long")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(doc_counts), hasher.n_buckets + 1))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()

    # Ignore buckets never seen in training: they carry no evidence, and smoothing would favour the rarest language.
    seen_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
    smoothed = counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        hasher, list(doc_counts), np.log(priors / priors.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language of each text as ``lang_pred`` and its posterior probability as ``score``.

    Ties are broken by ascending language name. The prediction is ``und`` with a score of 0 if the text is null
    or contains no letters, or if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_column(
        corpus.sanitized_text(),
        lambda texts: _predict(texts, broadcast_model.value),
        "language string, p double",
    )
    output_columns = {"lang_pred": col("guess.language"), "score": col("guess.p")}
    return corpus.unwrap_rows(
        corpus.wrap_rows(docs, prediction.alias("guess")), output_columns
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), hasher.n_buckets + 1), np.int64)
    counts_by_language = dict(zip(languages, counts))
    for chunk in iter_chunks(batches, "text"):
        for language in chunk["language"].unique():
            for buckets, _ in hasher.sparse_rows(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            ):
                counts_by_language[language.as_py()] += np.bincount(
                    buckets, minlength=hasher.n_buckets + 1
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    language_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.languages and has_letter.any():
        posteriors = model.posteriors(texts.filter(has_letter))
        language_indices[has_letter], scores[has_letter] = posteriors.argmax(
            axis=0
        ), posteriors.max(axis=0)
    predicted_languages = pa.array([*model.languages, UNDETERMINED]).take(
        language_indices
    )
    return pa.StructArray.from_arrays([predicted_languages, scores], ["language", "p"])
