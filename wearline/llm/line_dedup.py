"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly, in built-in expressions only.

Near repeats are found by a deletion-neighbourhood join. A variant of a line has a gap where a character was
deleted from it, or where another line may have had one. Lines are within `k` edits exactly if they share a variant
with `k` gaps. As the gaps keep their place, all lines of a variant are that close to each other, so each is joined
with the earliest alone, never with all the others.

A line has as many variants as characters. For a bound of one edit, deletions therefore start coarse. First half
of the line is deleted, then ever smaller windows within that half, and a window is followed up only if the text
around it is also that of another line. This loses no match, and leaves few and short windows to list variants for.
Text outside a window is compared by its hash.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wearline.llm.frames import (
    WORD_PATTERN,
    attach,
    eval_once,
    hint_shuffle_hash,
    prepare_for_skew_join,
    materialize,
    text_or_empty,
)

_MAX_ID = 2**63 - 1
# No line holds a line feed, so it can mark a gap.
_GAP_MARKER = "\n"
_WINDOWS_PER_STEP = 16
_MIN_WINDOW_WIDTH = 4
_MAX_FINAL_WINDOW_WIDTH = 64


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    *,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove each line within `max_edits` character edits of an earlier one; add `n_exact_lines` and `n_near_lines`.

    Earlier means in a document with a smaller integer id, or higher up in the same one. Lines are judged against
    the input, so a removed line still removes later ones. Lines without a word, or with fewer than `min_chars`
    characters, stay and match nothing. Bounds above one list the variants of whole lines and suit short lines only.

    Every row is returned. A null text stays null, and one that loses all lines becomes empty. Null ids come last.
    Rows with the same id are ordered by a hash of their text; if that is the same too, they are one document and all
    get its result. Other columns pass through, unless an added one has their name. An empty table gives no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    text = text_or_empty(text_column)
    identity = {
        "doc": coalesce(col(id_column).cast("long"), lit(_MAX_ID)),
        "tie": xxhash64(text),
    }
    texts = docs.select(
        *(value.alias(name) for name, value in identity.items()), text.alias("text")
    )

    lines = materialize(_hash_lines(texts, min_chars), "lines")
    firsts = lines.groupBy("halves").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    firsts = materialize(firsts, "distinct-lines")
    exact = lines.join(firsts.where(col("copies") > 1), "halves").where(
        col("place") > col("first")
    )
    repeats = exact.select("place.*", lit(True).alias("is_exact"))
    if max_edits:
        windows = (
            _build_candidate_windows(texts, firsts)
            if max_edits == 1
            else _build_full_line_windows(texts, firsts)
        )
        repeats = repeats.union(
            _find_near_duplicates(windows, max_edits).select("place.*", lit(False))
        )
    removals = repeats.groupBy("doc", "tie").agg(
        collect_set(when(col("is_exact"), col("line_no"))).alias("exact"),
        collect_set(when(~col("is_exact"), col("line_no"))).alias("near"),
    )

    def cleaned(removal: Column) -> dict[str, Column]:
        shortened = _remove_lines(text, concat(removal["exact"], removal["near"]))
        return {
            text_column: when(removal.isNull(), col(text_column)).otherwise(shortened),
            "n_exact_lines": coalesce(array_size(removal["exact"]), lit(0)).cast(
                "long"
            ),
            "n_near_lines": coalesce(array_size(removal["near"]), lit(0)).cast("long"),
        }

    return attach(docs, materialize(removals, "line-removals"), cleaned, **identity)


def _delete_window(
    text: Column, spare: Column, width: Column, index: Column
) -> tuple[Column, Column]:
    """Delete window number `index` from a text; return a hash of what is left, and the window.

    With a `spare` of 1 the window takes one more character, so that the rest lines up with a text one shorter.
    """
    size = length(text) - spare
    start = (index * width).cast("int")
    end = (least(start + width, size) + spare).cast("int")
    return xxhash64(size, left(text, start), substr(text, end + 1)), substr(
        text, start + 1, end - start
    )


def _delete_half(line: Column, choice: Column) -> tuple[Column, Column]:
    """The four choices are the first or second half, without or with a spare character."""
    spare = shiftright(choice, 1)
    return _delete_window(
        line, spare, shiftright(length(line) - spare + 1, 1), choice % 2
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Each line's place, and the hashes of its halves, which together also stand for the line itself."""
    line = col("line")
    lines = texts.select(
        "doc", "tie", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(
        line.rlike(WORD_PATTERN) & (length(left(line, lit(min_chars))) >= min_chars)
    ).select(
        struct("doc", "tie", "line_no").alias("place"),
        array(*(_delete_half(line, lit(choice))[0] for choice in range(4))).alias(
            "halves"
        ),
    )


def _with_line_text(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `line` to rows that name a `place`, splitting each document once."""
    asked = wanted.groupBy("place.doc", "place.tie").agg(
        collect_list(struct("*")).alias("requests")
    )

    def answers(lines: Column) -> Column:
        return transform(
            "requests",
            lambda request: request.withField(
                "line", lines[request["place"]["line_no"]]
            ),
        )

    joined = texts.join(
        hint_shuffle_hash(materialize(asked, "wanted-lines")), ["doc", "tie"]
    )
    return joined.select(inline(eval_once(split("text", "\n"), answers)))


def _build_full_line_windows(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    lines = _with_line_text(firsts.select(col("first").alias("place")), texts)
    return materialize(
        lines.select("place", lit(0).alias("around"), col("line").alias("window")),
        "line-windows",
    )


def _filter_candidate_windows(windows: DataFrame) -> DataFrame:
    """The windows whose surroundings another line has too. Two with a spare character also meet without it."""
    shared = windows.groupBy("around").agg(
        ((count("*") > 1) & (F.min("spare") == 0)).alias("is_shared")
    )
    return windows.join(
        prepare_for_skew_join(shared.where("is_shared")), "around", "left_semi"
    )


def _build_candidate_windows(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Short windows such that any two lines one edit apart have one each with the same text `around` it."""
    halves = firsts.select(
        col("first").alias("place"), posexplode("halves").alias("choice", "around")
    )
    halves = _with_line_text(
        _filter_candidate_windows(halves.withColumn("spare", shiftright("choice", 1))),
        texts,
    )
    _, half = _delete_half(col("line"), col("choice"))
    windows = materialize(
        halves.select("place", "spare", "around", half.alias("window")), "line-windows"
    )
    widest = windows.agg(F.max(length("window"))).first()[0] or 0
    while widest > _MAX_FINAL_WINDOW_WIDTH:
        windows = materialize(
            _filter_candidate_windows(_subdivide_windows(windows)), "line-windows"
        )
        widest = math.ceil(widest / _WINDOWS_PER_STEP)
    return windows


def _subdivide_windows(windows: DataFrame) -> DataFrame:
    size = length("window") - col("spare")
    sized = windows.withColumn(
        "width", greatest(ceil(size / _WINDOWS_PER_STEP), lit(_MIN_WINDOW_WIDTH))
    )
    last = greatest(ceil(size / col("width")) - 1, lit(0))
    rest, window = _delete_window(
        col("window"), col("spare"), col("width"), col("index")
    )
    return sized.withColumn("index", explode(sequence(lit(0), last))).select(
        "place",
        "spare",
        xxhash64("around", rest).alias("around"),
        window.alias("window"),
    )


def _expand_gap_variants(variant: Column) -> Column:
    """Even steps put the gap between two characters, odd ones in the place of a character."""

    def gapped(step: Column) -> Column:
        before = shiftright(step, 1)
        after = shiftright(step + 1, 1)
        return concat(
            left(variant, before), lit(_GAP_MARKER), substr(variant, after + 1)
        )

    return transform(sequence(lit(0), 2 * length(variant)), gapped)


def _find_near_duplicates(windows: DataFrame, max_edits: int) -> DataFrame:
    """The places of lines that share a variant with an earlier line, and are verified to be that close to it."""
    variants = windows.withColumn("variant", col("window"))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "variant", explode(_expand_gap_variants(col("variant")))
        )
    keyed = variants.select(
        xxhash64("around", "variant").alias("key"), "place", "window"
    )
    earliest = keyed.groupBy("key").agg(
        F.min(struct("place", "window")).alias("earliest"), count("*").alias("lines")
    )
    pairs = keyed.join(
        prepare_for_skew_join(earliest.where(col("lines") > 1)), "key"
    ).where("place > earliest.place")
    return pairs.where(levenshtein("window", "earliest.window") <= max_edits).select(
        "place"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), F.size(lines) - 1), line_numbers),
            lambda at: lines[at],
        )

    return concat_ws("\n", eval_once(split(text, "\n"), remaining))
