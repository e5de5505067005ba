"""Logged conversations as training text, in built-in expressions only.

A chat service logs the whole history again with every request, so one conversation turns up as many cumulative
snapshots. A rolling hash over the turns names every prefix of every conversation. A conversation whose full hash
is among the proper prefixes is such a snapshot, and an anti-join removes it before any text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wearline.llm.frames import materialize, text_or_empty, hash128

UNKNOWN_ROLE = "unknown"

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around the role and the text of each turn. The default is ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.before_text))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), *, part_turns: int = 1024
) -> DataFrame:
    """Render the conversations in `turns` (conv_id, turn, role, text) that are no prefix of a longer one.

    Returns `conv_id`, `part`, `n_turns`, `text` and `loss_spans`: the code point ranges (start, end exclusive) of
    what the template's trained role said, with the closing marks. A conversation is one row, unless its turn
    numbers reach `part_turns`: each such range of numbers is a `part`, and the parts joined are its whole text.

    Conversations are compared by their sequence of roles and texts. Of equal ones, that with the least id stays.
    Repeated rows count once. A null turn number comes first, and ties are ordered by role, then by the MD5 of the
    text. A null text is empty and a null role is `UNKNOWN_ROLE`. Rows without a `conv_id` belong to no conversation,
    and other columns are ignored. An empty table gives no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    logged = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        greatest(floor(col("turn") / part_turns), lit(0)).alias("part"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        md5(text_or_empty("text")).alias("digest"),
        text_or_empty("text").alias("text"),
    )
    kept = logged.join(
        materialize(
            _drop_prefix_conversations(logged.drop("text")), "maximal-conversations"
        ),
        _PART_KEY,
        "left_semi",
    )
    parts = kept.groupBy(*_PART_KEY).agg(
        sort_array(collect_set(struct(*_TURN_ORDER, "text"))).alias("turns")
    )
    rendered = transform(
        "turns", lambda turn: concat(template.header(turn), template.body(turn))
    )
    return parts.select(
        *_PART_KEY,
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", rendered).alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
    )


def _drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """The hash of a prefix is the XOR of its turns' hashes, each of which covers the turn's position."""
    numbered = _with_preceding_totals(
        turns.distinct().withColumn("one", lit(1)), ["one"], F.sum, lambda a, b: a + b
    )
    step = hash128("one_before", "role", "digest")
    steps = materialize(
        numbered.select(
            *_PART_KEY,
            *_TURN_ORDER,
            step["high"].alias("high"),
            step["low"].alias("low"),
        ),
        "turn-hashes",
    )
    rolled = _with_preceding_totals(
        steps, ["high", "low"], bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    continued = rolled.select(
        col("high_before").alias("high"), col("low_before").alias("low")
    ).distinct()
    whole = steps.groupBy("conv_id").agg(
        bit_xor("high").alias("high"), bit_xor("low").alias("low")
    )
    different = whole.groupBy("high", "low").agg(F.min("conv_id").alias("conv_id"))
    maximal = different.join(continued, ["high", "low"], "left_anti")
    return steps.select(*_PART_KEY).distinct().join(maximal, "conv_id", "left_semi")


def _with_preceding_totals(
    turns: DataFrame,
    names: list[str],
    total: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `{name}_before`, the total over the conversation's earlier turns. Only totals pass from part to part."""

    def over_earlier(name: str, keys: list[str], order: list[str]) -> Column:
        earlier = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(total(name).over(earlier), lit(0))

    per_part = turns.groupBy(*_PART_KEY).agg(
        *(total(name).alias(name) for name in names)
    )
    carried = per_part.select(
        *_PART_KEY,
        *(
            over_earlier(name, ["conv_id"], ["part"]).alias(f"{name}_before")
            for name in names
        ),
    )
    return turns.join(carried, _PART_KEY).withColumns(
        {
            f"{name}_before": combine(
                col(f"{name}_before"), over_earlier(name, _PART_KEY, _TURN_ORDER)
            )
            for name in names
        }
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state["length"] + length(template.header(turn))
        end = start + length(template.body(turn))
        extended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended).otherwise(
            state["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    nothing = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(turns, nothing, advance)["spans"]
