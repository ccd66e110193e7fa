"""Synthetic test documents: prose in invented languages, low-quality text, and edge-case rows."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import create_local_df

SYLLABLES = {
    "aa": "ka lo mi na su te ri wa ho yu ne".split(),
    "bb": "sch ung ein ber ach zu keit gen st lich pf".split(),
    "cc": "eau que ment oi è tion elle ier ou aux ç".split(),
    "dd": "ко ро ст на ли ве ть по же ду мы".split(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key listed_key row node doc term position score predicted rejected size shard slot tie task range item bin "
    "offset length piece group matches license digest n_tokens vector"
).split()


def words(draw: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(count)
    ]


def prose(draw: random.Random, lines: int, language: str = "aa") -> str:
    return "\n".join(
        " ".join(words(draw, draw.randint(5, 30), language)).capitalize() + "."
        for _ in range(lines)
    )


def junk(draw: random.Random, lines: int) -> str:
    """Generate low-quality test text by deliberately corrupting prose in one of three ways."""
    corrupt = draw.choice(
        [
            lambda word: f"{word}$$$",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 9,
        ]
    )
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(draw, lines).split("\n")
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicate rows and ids, extreme ids and special characters."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 3)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "12 34, 56!"),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, prose(rng, 2)),
        (6, duplicate_text.upper()),
        (None, duplicate_text),
        (None, prose(rng, 2)),
        (None, None),
        (7, prose(rng, 2_000)),
        (8, "x" * 40_000),
        (
            9,
            "It's e\u0301 J\u030c İ ΟΔΟΣ 漢字 😀 a\x00b\xa0c\u2028d <|endoftext|>x y<|startoftext|>!",
        ),
        (-(2**63), "One"),
        (2**63 - 1, "one"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence] = (), **extra_columns: str
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, *extra_columns)` rows, adding a column for each of `CLASHING_NAMES`."""
    return with_clashing_columns(
        create_local_df(
            spark, {"doc_id": "bigint", "text": "string", **extra_columns}, rows
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES if name not in df.columns}
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) as a multiset of rows, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. `edges` are pairs of row indexes."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
