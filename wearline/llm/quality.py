"""Rule-based quality filtering in built-in expressions: no shuffle and no user function.

A rule is a row of a threshold table that bounds one count of a text, or the ratio of two. `apply_rules` compiles
the table into a single projection over the counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from wearline.llm.frames import (
    WORD_PATTERN,
    eval_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_RUN_PATTERN = r"\p{Lu}\p{Lu}+"
BULLET_LINE_PATTERN = r"^[\x20\x09]*[-*•‣◦]\x20"
ELLIPSES = ("...", "…")

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as be by for from have in is it of on that the this to was with".split(),
    *"das dem den der des die ein eine ist mit nicht sich und von zu".split(),
    *"au dans de du en est et la le les par pour que qui sur un une".split(),
    *"con del el es las los no para por se su una y".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """Bounds, both inclusive, on the count `measure`, divided by the count `per` if one is named.

    A ratio over zero breaks no rule.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        value = try_divide(self.measure, self.per) if self.per else col(self.measure)
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("many_symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("many_capitals", "n_capital_runs", "n_words", at_most=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("mostly_bullets", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the `text_counts`, `broken_rules` (their names, in table order) and `kept`, true if none is broken.

    Every row is judged alone and on its whole text, so ids, other nulls and repeated rows do not matter. A null text
    is empty: all its counts are zero. Other columns pass through, unless an added one has their name. An empty table
    gives no rows.
    """
    counted = with_struct_fields(
        docs, text_counts(text_or_empty(text_column), stop_words)
    )
    verdicts = array(*(when(rule.is_broken(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    broken = array_compact(verdicts)
    return counted.withColumns({"broken_rules": broken, "kept": size(broken) == 0})


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the counts that rules can use. Words are split at ASCII white space and lines at line feeds.

    * `n_words`, and `word_chars`: the code points in them.
    * `n_symbols`, `n_capital_runs`: matches of `SYMBOL` and `CAPITAL_RUN`.
    * `n_stop_words`: words that are in `stop_words`, as given or capitalized.
    * `n_repeat_words`: words within a three-word window that the text has twice or more.
    * `n_lines`: lines with a word. `n_dup_lines` of them equal an earlier one, `n_bullet_lines` open with a
      bullet, and `n_ellipsis_lines` end in an ellipsis.
    """
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def trails_off(line: Column) -> Column:
        return array_contains(
            array(*(rtrim(line, lit(" \t\r")).endswith(mark) for mark in ELLIPSES)),
            True,
        )

    def counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capital_runs": regexp_count(text, lit(UPPERCASE_RUN_PATTERN)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, trails_off)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        split_words(text),
        lambda words: eval_once(filled_lines, lambda lines: counts(words, lines)),
    )


def _count_repeated_ngram_words(words: Column, width: int = 3) -> Column:
    """Sorting the windows puts equal ones side by side, which takes n log n steps however long the text is."""
    count = size(words) - (width - 1)
    starts = sequence(lit(0), count - 1)
    phrases = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + step] for step in range(width))),
    )
    windows = sort_array(arrays_zip(phrases.alias("phrase"), starts.alias("start")))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (window["phrase"] == before["phrase"]) | (
                window["phrase"] == after["phrase"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        newly_covered = transform(
            repeated, lambda start, at: least(start - get(repeated, at - 1), lit(width))
        )
        return aggregate(newly_covered, lit(0), lambda total, more: total + more)

    return when(
        count > 1, eval_once(eval_once(windows, repeated_starts), covered)
    ).otherwise(0)
