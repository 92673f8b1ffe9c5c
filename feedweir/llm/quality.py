"""Quality filtering with a rule cascade, ordered by rejections per CPU second, that stops at the first rejection."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedweir.llm import corpus
from feedweir.llm.batches import map_chunks, map_column

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(bullet.encode() for bullet in "-*•‣◦▪")
_ELLIPSES = (b"...", "…".encode())
_NON_LETTERS = (digits + punctuation).encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Lazily computed metrics for one UTF-8 text. Words are split on ASCII whitespace."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @property
    def n_lines(self) -> int:
        return len(self.lines)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self._count(corpus.WHITE_SPACE + _UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(_SYMBOLS)

    @cached_property
    def n_upper(self) -> int:
        return self._count(ascii_uppercase.encode())

    @cached_property
    def n_lower(self) -> int:
        return self._count(ascii_lowercase.encode())

    @cached_property
    def n_lettered_words(self) -> int:
        """Number of words containing a character other than ASCII digits and punctuation."""
        return len(self.text.translate(None, _NON_LETTERS).split())

    @cached_property
    def n_bullet_lines(self) -> int:
        return sum(line.lstrip().startswith(_BULLETS) for line in self.lines)

    @cached_property
    def n_cut_lines(self) -> int:
        return sum(line.rstrip().endswith(_ELLIPSES) for line in self.lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated trigrams, including their first occurrences."""
        first_seen, starts = {}, set()
        for start, trigram in enumerate(
            zip(self.words, self.words[1:], self.words[2:])
        ):
            if (first_start := first_seen.setdefault(trigram, start)) != start:
                starts.update((first_start, start))
        return len({start + offset for start in starts for offset in range(3)})

    def _count(self, byte_values: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, byte_values))


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. It must handle any text, because rule order varies between corpora."""

    name: str
    rejects: Callable[[TextMetrics], bool]


# Most thresholds come from MassiveText (Rae et al., 2021). No rule depends on a language-specific word list.
DEFAULT_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("repeated_lines", lambda m: 100 * m.dup_line_bytes > 20 * len(m.text)),
    Rule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 10 * m.n_words),
    Rule("few_letters", lambda m: 100 * m.n_lettered_words < 80 * m.n_words),
    Rule(
        "capitals",
        lambda m: m.n_upper > m.n_lower and 100 * m.n_upper > 30 * m.word_chars,
    ),
    Rule(
        "bullet_lines",
        lambda m: m.n_lines > 1 and 100 * m.n_bullet_lines > 90 * m.n_lines,
    ),
    Rule(
        "cut_lines",
        lambda m: m.n_cut_lines > 1 and 100 * m.n_cut_lines > 30 * m.n_lines,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rejection count and CPU time of a rule run in isolation on a sample."""

    rule: Rule
    n_sampled: int = 0
    n_rejected: int = 0
    nanoseconds: int = 0

    @property
    def rejections_per_second(self) -> float:
        """Smoothed rejection throughput. Adding 0.5 ranks rules with no rejections in the sample by cost."""
        return (self.n_rejected + 0.5) / max(self.nanoseconds, 1) * 1e9


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 2000
) -> list[RuleProfile]:
    """Profile the rules on about ``sample_size`` documents sampled from the whole corpus.

    Profiles are returned in descending order of rejections per second.
    """
    if not rules:
        return []
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_df = docs.sample(fraction, seed=0).select(
        corpus.sanitized_text().cast("binary").alias("text")
    )
    stats_df = map_chunks(
        sample_df.hint("rebalance"),
        partial(_profile_chunk, rules=rules),
        "rule long, n long, rejected long, nanoseconds long",
    )
    totals = {
        index: sums
        for index, *sums in stats_df.groupBy("rule")
        .sum("n", "rejected", "nanoseconds")
        .collect()
    }
    profiles = [
        RuleProfile(rule, *totals.get(index, ())) for index, rule in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_second)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``rejected_by``, the name of the first rule that a document fails, or null if it passes them all.

    Sampling only affects rule order, and therefore which rule is reported when several would reject; it never
    affects whether a document passes. ``measures`` lists ``TextMetrics`` attributes to add as columns for every
    document. Rows are evaluated independently, and null text is treated as empty.
    """
    cascade = [profile.rule for profile in profile_rules(docs, rules, sample_size)]
    verdict = map_column(
        corpus.sanitized_text().cast("binary"),
        partial(_run_cascade, cascade=cascade, measures=measures),
        ", ".join(["rejected_by string", *(f"{name} long" for name in measures)]),
    )
    result_columns = {name: col("verdict")[name] for name in ("rejected_by", *measures)}
    return corpus.unwrap_rows(
        corpus.wrap_rows(docs, verdict.alias("verdict")), result_columns
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows that pass all rules, unchanged."""
    evaluated_df = apply_quality_rules(
        corpus.wrap_rows(docs, col("text")), rules, sample_size=sample_size
    )
    return evaluated_df.where("rejected_by IS NULL").select("row.*")


def _profile_chunk(chunk: pa.RecordBatch, rules: Sequence[Rule]) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    n_rejected = []
    elapsed_ns = []
    for rule in rules:
        start_ns = time.thread_time_ns()
        n_rejected.append(sum(bool(rule.rejects(TextMetrics(text))) for text in texts))
        elapsed_ns.append(time.thread_time_ns() - start_ns)
    rule_indices = list(range(len(rules)))
    n_sampled = [len(texts)] * len(rules)
    return pa.record_batch(
        {
            "rule": rule_indices,
            "n": n_sampled,
            "rejected": n_rejected,
            "nanoseconds": elapsed_ns,
        }
    )


def _run_cascade(
    texts: pa.Array, cascade: Sequence[Rule], measures: Sequence[str]
) -> pa.Array:
    def evaluate(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return rejected_by, *(getattr(metrics, name) for name in measures)

    fields = {"rejected_by": pa.string(), **dict.fromkeys(measures, pa.int64())}
    return pa.array(map(evaluate, texts.to_pylist()), pa.struct(fields))
