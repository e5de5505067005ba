"""Pre-tokenize UTF-8 text into words for byte-level BPE, one chunk of texts at a time.

Word boundaries match the byte-level split pattern, `'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?others|spaces`,
but are computed with vectorized operations on character classes instead of a regular expression.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from wearline.llm.batches import concat_ranges

LETTER, DIGIT, OTHER, SPACE, RESERVED = range(5)
# This byte never occurs in valid UTF-8, so it can terminate each text in a chunk.
END_OF_TEXT = b"\xff"

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNCLASSIFIED = 255


class CharacterClasses:
    """Cached character class lookup. Classes come from the tokenizers library so they match its Unicode version."""

    def __init__(self):
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        self._of_single_bytes = self._of_code_points(np.arange(128)).tobytes() + bytes(
            [RESERVED] * 128
        )

    def of_bytes(self, text: bytes) -> np.ndarray:
        """For each byte of valid UTF-8, return the class of the character it belongs to."""
        data = np.frombuffer(text, np.uint8)
        classes = np.frombuffer(
            bytearray(text.translate(self._of_single_bytes)), np.uint8
        )
        lead_offsets = np.flatnonzero((data >= 0xC0) & (data < 0xF8))
        sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        code_points = data[lead_offsets] & (0x7F >> sizes)
        for offset in range(1, 4):
            has_byte = sizes > offset
            code_points[has_byte] = (
                code_points[has_byte] << 6
                | data[lead_offsets[has_byte] + offset] & 0x3F
            )
        classes[concat_ranges(lead_offsets, sizes)] = np.repeat(
            self._of_code_points(code_points), sizes
        )
        return classes

    def _of_code_points(self, code_points: np.ndarray) -> np.ndarray:
        for cp in np.unique(
            code_points[self._known[code_points] == _UNCLASSIFIED]
        ).tolist():
            probes = ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!"))
            matches = (
                kind
                for kind, probe in probes
                if len(self._splitter.pre_tokenize_str(probe + chr(cp))) == 1
            )
            self._known[cp] = next(matches, SPACE)
        return self._known[code_points]


class Pretokenizer:
    """Finds word boundaries. Each reserved string and each `END_OF_TEXT` is treated as a separate word."""

    def __init__(self, reserved: Iterable[bytes]):
        self._classes = CharacterClasses()
        longest_first = sorted(reserved, key=len, reverse=True)
        self._reserved = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def word_starts(self, text: bytes) -> np.ndarray:
        """Return the start offset of each word in `text`, which must end with `END_OF_TEXT`."""
        data = np.frombuffer(text, np.uint8)
        classes = self._classes.of_bytes(text)
        is_start = data == END_OF_TEXT[0]
        for match in self._reserved.finditer(text) if self._reserved else ():
            classes[match.start() : match.end()] = RESERVED
            is_start[match.start()] = True
        is_start[0] = True
        is_start[1:] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(data, classes, is_start)
        _split_contractions(data, classes, is_start)
        return np.flatnonzero(is_start)


def _split_trailing_whitespace(
    data: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Split off the last whitespace character before a word. A space prefixes the word; any other is its own word."""
    offsets = np.flatnonzero((classes[:-1] == SPACE) & (classes[1:] < SPACE))
    is_start[offsets[data[offsets] == ord(" ")] + 1] = False
    while (is_continuation := data[offsets] & 0xC0 == 0x80).any():
        offsets -= is_continuation
    is_start[offsets] = True


def _split_contractions(
    data: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes] & (classes[apostrophes] == OTHER)]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & (classes[matches + offset] == LETTER)
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
