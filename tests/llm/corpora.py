"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from tests.helpers import create_df, collect_rows

MAX_DOC_ID = 2**63 - 1

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "tag",
    "row",
    "digest",
    "runs",
    "n_rows",
    "salt",
    "node",
    "label",
    "parts",
    "odd.name",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "su",
    "né",
    "dra",
    "vo",
    "pin",
    "ßel",
    "or",
    "ub",
    "the",
    "xi",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with about nine words per sentence and three sentences per paragraph."""
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [22, 2, 2, 1], k=n_words - 1
    )
    return "".join(
        word + separator
        for word, separator in zip(words(seed, n_words), [*separators, "."])
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, shared passages, nulls, blanks, duplicate IDs and a very long text."""
    passage = generate_text(100, 120)
    footer = "All Rights Reserved By Nobody."
    near_duplicate = generate_text(1, 300).replace(words(1, 300)[150], "changed", 1)
    return [
        (1, generate_text(1, 300)),
        (2, near_duplicate),
        (3, generate_text(1, 300)),
        (-4, f"{generate_text(4, 80)} {passage} {generate_text(5, 80)}\n{footer}"),
        (5, f"{generate_text(6, 90)}\n{passage}\n \t{footer.upper()}\r\n{footer}"),
        (6, f"{generate_text(7, 100)} {generate_text(7, 100)}"),
        (7, None),
        (8, ""),
        (9, " \t\n\x0b\x0c\r\n\n"),
        (10, "x"),
        (11, generate_text(11, 70)),
        (11, generate_text(11, 70)),
        (12, f"{generate_text(12, 60)}\n{footer}"),
        (12, generate_text(13, 60)),
        (None, f"{footer}\n{generate_text(14, 60)}"),
        (None, generate_text(15, 60)),
        (None, None),
        (
            2**40,
            "今日は晴れです。" * 40
            + "\U0001f600 Ünï\u00a0cödé\u2003 ΣΟΦΟΣ İ\x00 <|endoftext|> it's  2,5.",
        ),
        (17, "a" * 3000),
        (18, "12345 67890 #$% " * 30),
        (19, generate_text(19, 90_000)),
    ]


def create_corpus_df(spark, rows, n_partitions: int = 3):
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``CONFLICTING_COLUMNS`` filled with their own names."""
    schema = ", ".join(
        [
            "doc_id BIGINT, text STRING",
            *(f"`{name}` STRING" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).repartition(n_partitions)


def collect_results(df, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = [dict(zip(df.columns, row)) for row in collect_rows(df)]
    assert df.columns[: len(CONFLICTING_COLUMNS) + 2] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def rank(doc_id: int | None) -> int:
    return MAX_DOC_ID if doc_id is None else doc_id


def flags_to_spans(flags) -> list[dict]:
    """Convert maximal runs of true flags to half-open spans in the operators' output format."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(padded) - 1) if padded[i] != padded[i + 1]]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
