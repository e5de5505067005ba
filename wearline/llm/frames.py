"""DataFrame helpers shared by the corpus operators. None of them run Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from wearline.operators.skew import shuffle_partitions
from wearline.scratch import new_scratch_path, write_and_read_back

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def hash128(*values: Column | str) -> Column:
    """Return a 128-bit hash, for cardinalities at which a 64-bit hash would collide."""
    return struct(
        xxhash64(lit(0), *values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def eval_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once per row. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: fn(x))[0]


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator (`explode`) so the optimizer cannot inline it into every downstream filter.
    """
    name = unused_column_name(df)
    nested = df.withColumn(name, explode(array(struct_col)))
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate so that AQE can split skewed keys when it is joined back to its source rows.

    Spark only optimizes a skew join if both sides read directly from a shuffle. The coalesce moves no rows, but it
    hides from the planner that the aggregate is already partitioned by the join key.
    """
    return aggregated.coalesce(shuffle_partitions(aggregated.sparkSession))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark `df`, the smaller side of a join with document text, as the build side of a shuffle hash join.

    This avoids both sorting the text and broadcasting a table that grows with the corpus.
    """
    return df.hint("shuffle_hash")


def attach(
    df: DataFrame,
    results: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
    **join_keys: Column
) -> DataFrame:
    """Left join `results` to `df` without name collisions, and add the `columns` derived from each match.

    `join_keys` maps each key column of `results` to an expression over `df`. `columns` receives the matching row as a
    struct, which is null for unmatched rows.
    """
    name = unused_column_name(df)
    result = col(name)
    join_conditions = [value == result[key] for key, value in join_keys.items()]
    lookup = hint_shuffle_hash(results.select(struct("*").alias(name)))
    return (
        df.join(lookup, join_conditions, "left").withColumns(columns(result)).drop(name)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared checkpoint directory, clean up its shuffle files, and read it back."""
    return materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Like `materialize`, but write to a new directory at `path`."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_and_read_back(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
