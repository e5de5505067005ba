"""Byte-level BPE encoding and decoding with a given vocabulary, as column functions that need no shuffle.

Each task pre-tokenizes its texts into words, applies BPE merges once per distinct word, and gathers the token ids of
each text from the results. Ids are returned as an `array<int>` or packed into a binary of little-endian unsigned
32-bit integers. The packed format is cheaper to transfer and is what training data loaders memory-map.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, make_valid_utf8

from wearline.llm.batches import (
    binary_array,
    flatten_binary,
    list_array,
    map_chunks,
    sizes_to_offsets,
)
from wearline.llm.merging import ID_BYTES, Merges, QueueMerger, pack_ids
from wearline.llm.pretokenizer import END_OF_TEXT, Pretokenizer

MAX_VOCABULARY_BYTES = 64 << 20

# Vocabularies represent printable bytes as themselves and map all other bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_CODEPOINT_TO_BYTE = {_BYTE_TO_CODEPOINT.get(byte, byte): byte for byte in range(256)}

Merger = Callable[[Merges], Callable[[pa.Array], pa.Array]]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the tokenizers library, serialized with the job."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file on the driver, rejecting unsupported configurations that would encode incorrectly."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        unsupported_options = [
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                )
            ),
            *(
                token.get(name)
                for token in spec["added_tokens"]
                for name in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    def added_tokens(self) -> dict[bytes, int]:
        return {
            token["content"].encode(): token["id"]
            for token in json.loads(self.definition)["added_tokens"]
        }

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Unused ids map to empty bytes."""
        token_to_id = json.loads(self.definition)["model"]["vocab"]
        tokens = {id_: content for content, id_ in self.added_tokens().items()}
        tokens |= {
            id_: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, id_ in token_to_id.items()
            if id_ not in tokens
        }
        return [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)]

    def merges(self) -> Merges:
        model = json.loads(self.definition)["model"]
        ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return Merges(
            id_of_byte=[
                ids[chr(_BYTE_TO_CODEPOINT.get(byte, byte))] for byte in range(256)
            ],
            by_rank=[
                (ids[left], ids[right], ids[left + right]) for left, right in pairs
            ],
        )


def encode(
    text: Column,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    merger: Merger = QueueMerger,
) -> Column:
    """Encode the full text as token ids, matching the tokenizers library with no special tokens added.

    Added tokens found in the text map to their own ids. Null or empty text yields no ids, and invalid UTF-8 is
    replaced with U+FFFD. The result depends only on the text, so other columns and duplicate rows have no effect.
    """
    merges = vocabulary.merges()
    added_tokens = vocabulary.added_tokens()

    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in chunks:
            encoder = encoder or _Encoder(merger(merges), added_tokens)
            data, offsets = encoder.encode(texts)
            yield (
                binary_array(data, offsets)
                if packed
                else list_array(data.view("<i4"), np.diff(offsets) // ID_BYTES)
            )

    return map_chunks(
        _to_valid_utf8_bytes(text), encode_chunks, "binary" if packed else "array<int>"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids, as an array or packed, by concatenating their tokens, including special tokens.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary.token_bytes())
    return map_chunks(ids, lambda chunks: map(decoder.decode, chunks), "string")


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode the text, returning a struct of the packed `ids` and the `decoded` text.

    Use this to check whether a vocabulary is lossless on a corpus. Chaining `encode` and `decode` gives the same
    result, but uses two Python workers per task instead of one.
    """
    merges = vocabulary.merges()
    added_tokens = vocabulary.added_tokens()
    decoder = _Decoder(vocabulary.token_bytes())

    def round_trip_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(QueueMerger(merges), added_tokens)
        for texts in chunks:
            ids = binary_array(*encoder.encode(texts))
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return map_chunks(
        _to_valid_utf8_bytes(text), round_trip_chunks, "ids binary, decoded string"
    )


def token_count(packed_ids: Column) -> Column:
    return (length(packed_ids) / ID_BYTES).cast("long")


def _to_valid_utf8_bytes(text: Column) -> Column:
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def _flatten_ids(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(chunk.type):
        return chunk.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(
            chunk.value_lengths().fill_null(0).to_numpy()
        )
    data, offsets = flatten_binary(chunk)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"Packed ids must have {ID_BYTES} bytes each")
    return data.view("<i4"), offsets // ID_BYTES


class _Encoder:
    def __init__(
        self, merge: Callable[[pa.Array], pa.Array], added_tokens: dict[bytes, int]
    ):
        self._merge = merge
        self._pretokenizer = Pretokenizer(added_tokens)
        self._reserved = pa.array([END_OF_TEXT, *added_tokens])
        self._reserved_ids = pa.array(
            [b"", *(pack_ids([id_]) for id_ in added_tokens.values())]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated packed ids of all texts and each text's byte offsets into that buffer."""
        text_starts = flatten_binary(texts)[1] + np.arange(len(texts) + 1)
        joined = END_OF_TEXT.join([*texts.to_pylist(), b""])
        word_starts = np.append(self._pretokenizer.word_starts(joined), len(joined))
        words = binary_array(
            np.frombuffer(joined, np.uint8), word_starts
        ).dictionary_encode()
        reserved_ids = self._reserved_ids.take(
            pc.index_in(words.dictionary, self._reserved)
        )
        ids = pc.coalesce(reserved_ids, self._merge(words.dictionary)).cast(
            pa.large_binary()
        )
        data, word_offsets = flatten_binary(ids.take(words.indices))
        return data, word_offsets[np.searchsorted(word_starts, text_starts)]


class _Decoder:
    def __init__(self, token_bytes: list[bytes]):
        self._tokens = pa.array([*token_bytes, b""], pa.large_binary())
        self._nothing = len(token_bytes)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids, offsets = _flatten_ids(ids)
        token_indices = np.where(
            (flat_ids >= 0) & (flat_ids < self._nothing), flat_ids, self._nothing
        )
        data, token_offsets = flatten_binary(self._tokens.take(token_indices))
        texts = binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
