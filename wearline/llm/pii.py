"""Detect and redact personally identifiable information (PII) with column functions that require no shuffle.

A regular expression finds candidate spans, a validator checks them (by checksum if the PII type has one), and
context words raise or lower the confidence score. Spans that meet the minimum score are reported.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from wearline.llm.batches import map_chunks

CONTEXT_CHARS = 48
POSITIVE_CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one PII type. Matches are leftmost and non-overlapping; a match that fails validation is not retried.

    `clue` is a fast RE2 prefilter that must match every text `pattern` matches; other texts are skipped. `score` is
    the base score of a valid match, before adjusting for nearby `support_words` (space-separated) or
    `NEGATIVE_CONTEXT_WORDS`.
    """

    kind: str
    clue: str
    pattern: str
    score: float
    support_words: str = ""
    is_valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                context_words = set(re.findall(r"[^\W\d_]+", context.lower()))
                has_positive = not context_words.isdisjoint(self.support_words.split())
                has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
                score = (
                    self.score
                    + POSITIVE_CONTEXT_BOOST * has_positive
                    - NEGATIVE_CONTEXT_PENALTY * has_negative
                )
                yield Span(self.kind, start, end, round(min(score, 1.0), 6))


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(digits: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(digits, (3, 7, 1) * 3)) % 10
        == 0
    )


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 3 <= len(_extract_digits(text)) <= len(text) - 3


# These scores meet the default `min_score` regardless of context words. The lookbehinds do not affect the matches;
# they prevent the search from restarting at every character of a long run.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        support_words="contact correo courriel email mail",
    ),
    Recognizer(
        "ip",
        clue=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        support_words="address client host ip server",
        is_valid=_is_ipv4,
    ),
    Recognizer(
        "card",
        clue=r"[0-9](?:[ -]?[0-9]){13}",
        pattern=r"[0-9](?:[ -]?[0-9]++)++",
        score=0.8,
        support_words="amex card carte credit debit karte mastercard tarjeta visa",
        is_valid=_is_card,
    ),
    Recognizer(
        "phone",
        clue=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        support_words="call fax mobile phone tel telefon teléfono téléphone",
        is_valid=_is_phone,
    ),
)
DEFAULT_RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        clue=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        support_words="account bank compte cuenta iban konto",
        is_valid=passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        clue=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        score=0.6,
        support_words="address client host ip ipv server",
        is_valid=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        clue=r"-[0-9]{2}-",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        support_words="security social ssn taxpayer",
        is_valid=_is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        clue=r"[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        score=0.3,
        support_words="aba bank routing",
        is_valid=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.4,
        support_words="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        "secret",
        clue=r"[0-9]",
        pattern=r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
        score=0.3,
        support_words="apikey bearer credential key password secret token",
        is_valid=_looks_random,
    ),
)


def find_pii(
    text: Column,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans in the full text as an array of (kind, start, end, score).

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, with ties in `recognizers` order;
    spans of different kinds may overlap. Null or empty text has no spans. The result depends only on the text, so
    other columns and duplicate rows have no effect.
    """

    def detect_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, recognizers, min_score), pa.list_(_SPAN_TYPE)
        )

    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return map_chunks(
        make_valid_utf8(text), lambda chunks: map(detect_chunk, chunks), return_type
    )


def redact_pii(
    text: Column,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Replace each span reported by `find_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the first span's kind. Null text stays null.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        detections = zip(
            texts.to_pylist(), _detect_spans(texts, recognizers, min_score)
        )
        return pa.array(
            [_mask_spans(text, spans) if spans else text for text, spans in detections],
            pa.string(),
        )

    return map_chunks(
        make_valid_utf8(text), lambda chunks: map(redact_chunk, chunks), "string"
    )


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.clue)
        ).to_pylist():
            spans_by_row[row] += (
                span
                for span in recognizer.spans(texts[row].as_py())
                if span.score >= min_score
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
