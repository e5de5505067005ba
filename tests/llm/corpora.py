"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearline.operators.lookups import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "_work _WORK_ id doc tie node key start end spans line bytes ids length offset digest vote".split()

_SYLLABLES = "ka to mi ré ñu sö la ver en dis ol pra 語 ti um".split()


def generate_text(n_words: int, seed: int, words_per_line: int = 25) -> str:
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "and", "of"])
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts; null, duplicate and extreme ids; a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n\x0b\x0c "),
        (9004, "x"),
        (9005, "Ünïcode spaces stay ÀB 😀 \x00 inside words\r\n"),
        (9006, generate_text(long_text_words, 9006, words_per_line=long_text_words)),
        (9007, generate_text(80, 9007)),
        (9007, generate_text(80, 9007)),
        (9007, generate_text(70, 9008)),
        (None, generate_text(60, 9009)),
        (None, generate_text(80, 9007)),
        (None, None),
        (-(2**62), generate_text(55, 9010)),
        (2**62, generate_text(55, 9010)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal ones."""
    docs = create_local_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def component_ids(ids: list[int | None], edges) -> list[int | None]:
    """Return the minimum id in each row's connected component, given `edges` as pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
