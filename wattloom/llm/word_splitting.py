"""Pre-tokenizes texts into the words that a byte-level BPE tokenizer encodes independently.

The ``tokenizers`` library's Unicode tables are part of its file format, so its normalizer and pre-tokenizer
are the source of truth. Because they are slow, texts are first split into segments at guaranteed word
boundaries, and a segment made up only of common letters takes a fast path that treats it as a single word.
"""

from __future__ import annotations

import json
import re
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattloom.llm.batches import (
    WHITESPACE_BYTES,
    as_bytes,
    to_list_array,
    sizes_to_offsets,
)

# Byte-level vocabularies map these bytes to the same code points, and the others to 256 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, start=256)
)

# A special token becomes a word prefixed with this byte, which never occurs in UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Latin, Greek, Cyrillic, kana, Han and Hangul letters with the same NFC and lowercase forms in every Unicode version.
COMMON_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žά-ώЀ-џぁ-んァ-ン一-龥가-힣"

# The steps and patterns for which the segment boundaries are known to be safe.
_SUPPORTED_STEPS = {"Sequence", "NFC", "Lowercase", "Replace", "Split", "ByteLevel"}
_SUPPORTED_PATTERNS = [
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
]
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def label_bytes(label: str) -> bytes:
    """Decode a byte-level token string to its raw bytes."""
    return label.translate(CODEPOINT_TO_BYTE).encode("latin-1")


def _byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), dtype=bool
    )


class WordSplitter:
    """Splits text into words according to the ``settings`` of a tokenizer file."""

    def __init__(self, settings: dict):
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(settings | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._punctuation = bytes(
            set(punctuation.encode()).difference("".join(special_tokens).encode())
        )
        (sample,) = self._library_words(" A")
        self._keeps_space = sample.startswith(b" ")
        self._lowers = sample.islower()

    @staticmethod
    def supports(settings: dict) -> bool:
        """Return whether the settings use only steps and options that this class implements."""
        steps_json = json.dumps([settings["normalizer"], settings["pre_tokenizer"]])
        added_tokens = settings["added_tokens"]
        num_supported_patterns = sum(
            steps_json.count(json.dumps({"Regex": pattern}))
            for pattern in _SUPPORTED_PATTERNS
        )
        return (
            {"ByteLevel"}
            <= set(re.findall(r'"type": "(\w+)"', steps_json))
            <= _SUPPORTED_STEPS
            and steps_json.count('"pattern"') == num_supported_patterns
            and '"add_prefix_space": true' not in steps_json
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            and not any(re.search(r"\s", token["content"]) for token in added_tokens)
        )

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments where whitespace begins or punctuation follows a letter.

        Returns the segments and the index of each text's first segment.
        """
        encoded = as_bytes(texts)
        data = b"".join(encoded)
        offsets = sizes_to_offsets([len(text) for text in encoded])
        is_space = _byte_membership_mask(data, WHITESPACE_BYTES)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[2:-1] = (
            is_space[2:]
            & ~is_space[1:-1]
            & ~_byte_membership_mask(data, _UNICODE_SPACE_BYTES)[:-2]
        )
        is_boundary[1:-1] |= (
            _byte_membership_mask(data, self._punctuation)[1:]
            & _byte_membership_mask(data, ascii_letters.encode())[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        return segments, np.searchsorted(boundaries, offsets)

    def words(self, segments: pa.Array) -> pa.ListArray:
        """Return the normalised words of each segment, as bytes."""
        is_fast_path = pc.match_substring_regex(
            segments, f"^ ?[{COMMON_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        fast_words = segments.filter(is_fast_path)
        fast_words = pc.utf8_lower(fast_words) if self._lowers else fast_words
        fast_words = (
            fast_words if self._keeps_space else pc.ascii_ltrim_whitespace(fast_words)
        )
        fallback_words = [
            self._library_words(segment.decode())
            for segment in as_bytes(segments.filter(~is_fast_path))
        ]
        word_arrays = [
            pa.array(fallback_words, pa.list_(pa.binary())),
            to_list_array(np.arange(len(fast_words) + 1), fast_words.cast(pa.binary())),
        ]
        indices = (
            np.where(
                is_fast_path,
                len(fallback_words) + np.cumsum(is_fast_path),
                np.cumsum(~is_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(word_arrays).take(indices)

    def _library_words(self, segment: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(segment)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words += [
                    label_bytes(word) for word, _ in self._split(self._normalize(part))
                ]
        return words
