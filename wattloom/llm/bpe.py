"""Byte-pair encoding and decoding of a corpus with a compiled tokenization automaton.

Reads byte-level BPE files from the ``tokenizers`` library and matches its output. Texts are pre-tokenized
as configured in the file, and the automaton applies all merges. The automaton is compiled once and
broadcast; its size depends only on the tokenizer file. No shuffle is required.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.batches import (
    as_bytes,
    iter_chunk_slices,
    to_list_array,
    sizes_to_offsets,
)
from wattloom.llm.rows import to_result_df, apply_text_conf_defaults, to_working_df
from wattloom.llm.token_automaton import NONE, TokenAutomaton, compile_merges
from wattloom.llm.word_splitting import (
    CODEPOINT_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    WordSplitter,
    label_bytes,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize ``text`` without truncation and add the result as ``token_ids``.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``. No special tokens are added,
    but those already in the text are recognized. Null text is treated as empty and yields no tokens. Rows are
    encoded independently, regardless of id. Other columns pass through unless an output column has the same name.
    """
    encode_udf = _make_codec_udf(
        docs.sparkSession, tokenizer_file, "array<int>", Codec.encode
    )
    return to_result_df(to_working_df(docs), docs, token_ids=encode_udf("text"))


def decode(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``. Keeps special tokens and skips null and unknown ids."""
    apply_text_conf_defaults(df.sparkSession)
    decode_udf = _make_codec_udf(
        df.sparkSession, tokenizer_file, "string", Codec.decode
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids").cast("array<long>")))


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and then decode each text in a single Python UDF call."""

    def encode_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    udf = _make_codec_udf(
        docs.sparkSession,
        tokenizer_file,
        "token_ids array<int>, decoded string",
        encode_decode,
    )
    df = to_working_df(docs).withColumn("coded", udf("text"))
    return to_result_df(
        df, docs, token_ids=F.col("coded.token_ids"), decoded=F.col("coded.decoded")
    )


def _make_codec_udf(
    spark: SparkSession,
    path: str | None,
    return_type: str,
    batch_fn: Callable[[Codec, pa.Array], pa.Array],
) -> Callable[[Column | str], Column]:
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        broadcast_tokenizer = spark.sparkContext.broadcast(
            compile_tokenizer(file.read())
        )

    @F.arrow_udf(return_type)
    def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(**broadcast_tokenizer.value)
        for batch in batches:
            yield batch_fn(codec, batch)

    return apply_codec


@lru_cache(maxsize=2)
def compile_tokenizer(definition: str) -> dict:
    """Compile tokenizer JSON into ``Codec`` keyword arguments. Raises ``ValueError`` for unsupported options."""
    settings = json.loads(definition)
    model = settings.pop("model")
    if (
        model.get("type", "BPE") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or (settings["decoder"] and settings["decoder"]["type"] != "ByteLevel")
        or not WordSplitter.supports(settings)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    vocabulary = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    # Row 1 holds the symbols for the last byte of a word.
    symbols = np.empty((2, 256), np.int64)
    suffix = model.get("end_of_word_suffix") or ""
    for codepoint, byte in CODEPOINT_TO_BYTE.items():
        symbols[:, byte] = (
            vocabulary[chr(codepoint)],
            vocabulary[chr(codepoint) + suffix],
        )
    to_bytes = label_bytes if settings["decoder"] else str.encode
    labels = {token_id: to_bytes(label) for label, token_id in vocabulary.items()}
    labels |= {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    vocab_size = max(labels) + 1
    return {
        "settings": settings,
        "tables": vars(compile_merges(vocab_size, merges)),
        "symbols": symbols,
        "labels": pa.array(map(labels.get, range(vocab_size)), pa.binary()),
    }


class Codec:
    """Encodes and decodes Arrow arrays within a task."""

    def __init__(
        self, settings: dict, tables: dict, symbols: np.ndarray, labels: pa.Array
    ):
        self._splitter = WordSplitter(settings)
        self._automaton = TokenAutomaton(**tables)
        self._symbols, self._labels = symbols, labels
        self._separator = b"" if settings["decoder"] else b" "
        added_tokens = settings["added_tokens"]
        self._special_words = pa.array(
            [
                SPECIAL_TOKEN_MARKER + token["content"].encode()
                for token in added_tokens
            ],
            pa.binary(),
        )
        self._special_tokens = pa.array(
            [[token["id"]] for token in added_tokens], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return pa.concat_arrays(
            [
                self._encode_chunk(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list by concatenating its token bytes, space-separated if the tokenizer has no decoder."""
        ids = token_ids.flatten().fill_null(NONE).to_numpy()
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(labels.is_null()), offsets)
        joined = pc.binary_join(
            to_list_array(offsets, labels.drop_null()), self._separator
        )
        return pa.array(
            [data.decode(errors="replace") for data in as_bytes(joined)], pa.string()
        )

    def _encode_chunk(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts, splitting each distinct segment and encoding each distinct word only once."""
        segments, text_offsets = self._splitter.stretches(texts)
        segments = segments.dictionary_encode()
        word_lists = self._splitter.words(segments.dictionary)
        words = word_lists.flatten().dictionary_encode()
        segment_tokens = _concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )
        return _concat_lists(segment_tokens.take(segments.indices), text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data = np.frombuffer(b"".join(as_bytes(words)), np.uint8)
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        symbols = self._symbols[0][data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._symbols[1][data[last_byte_indices]]
        tokens, token_offsets = self._automaton.encode(symbols, offsets)
        special_tokens = self._special_tokens.take(
            pc.index_in(words, self._special_words)
        )
        return pc.coalesce(
            special_tokens, to_list_array(token_offsets, tokens.astype(np.int32))
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)
