"""Test the tokenization automaton against naive BPE merging, and text encoding against the tokenizers library."""

import json
import os
import random
import re
from functools import cache
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_input_rows,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, create_df
from wattloom.llm.batches import sizes_to_offsets
from wattloom.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    Codec,
    compile_tokenizer,
    decode,
    encode,
)
from wattloom.llm.queries import token_digests
from wattloom.llm.token_automaton import compile_merges
from wattloom.llm.word_splitting import COMMON_LETTERS

TOKENIZER_FILES = [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"]
WHITESPACE_SAMPLES = [" ", "  ", "\n", "\xa0", " ", "　", "\x1c"]
EDGE_CASE_STRINGS = [
    *WHITESPACE_SAMPLES,
    "'s",
    "'LL",
    "<|endoftext|>",
    "</w>",
    "Σ",
    "́",
    "12",
    "Word",
    "é",
    ".",
    "!?",
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def library(name):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@cache
def codec(name):
    return Codec(
        **compile_tokenizer(get_tokenizer_path(name).read_text(encoding="utf-8"))
    )


def expected(name, text):
    token_ids = library(name).encode(text or "", add_special_tokens=False).ids
    return token_ids, library(name).decode(token_ids, skip_special_tokens=False)


def apply_merges_naive(word, merges):
    text = "".join(map(chr, word))
    for left, right, merged in merges:
        text = text.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, text))


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_merging_on_all_short_words(seed):
    rng, pair_to_token = random.Random(seed), {}
    while len(pair_to_token) < 12:
        pair_to_token.setdefault(
            (
                rng.randrange(len(pair_to_token) + 2),
                rng.randrange(len(pair_to_token) // 2 + 2),
            ),
            len(pair_to_token) + 2,
        )
    merges = [(*pair, merged) for pair, merged in pair_to_token.items()]
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    tokens, offsets = compile_merges(14, merges).encode(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )
    actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [apply_merges_naive(word, merges) for word in words]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@examples(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=5) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    token_ids = codec(name).encode(pa.array(texts))
    assert list(
        zip(token_ids.to_pylist(), codec(name).decode(token_ids).to_pylist())
    ) == [expected(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_common_letters_can_bypass_pre_tokenizer(name):
    text = " ".join(
        re.findall(f"[{COMMON_LETTERS}]{{1,7}}", "".join(map(chr, range(0xD800))))
    )
    assert codec(name).encode(pa.array([text])).to_pylist() == [expected(name, text)[0]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_documents(spark, name):
    result_df = decode(
        encode(
            documents(spark, make_edge_case_documents()), str(get_tokenizer_path(name))
        ),
        str(get_tokenizer_path(name)),
    )
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_df, result_rows)
    actual = [(row.doc_id, row.text, row.token_ids, row.decoded) for row in result_rows]
    assert_same_rows(
        actual,
        [
            (doc_id, text, *expected(name, text))
            for doc_id, text in make_edge_case_documents()
        ],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(
        spark, [(None,), ([],), ([0, None, -5, 10**6, 1],)], "token_ids array<long>"
    )
    assert_same_rows(decode(df).select("decoded"), [("",), ("",), ('! "',)])


def test_rejects_unsupported_options_and_out_of_order_merges():
    tokenizer_config = json.loads(
        get_tokenizer_path(DEFAULT_TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_merges(4, [(0, 3, 2), (0, 1, 3)])


def test_query_matches_reference_tokenizer(spark, small_extract):
    expected_digests = []
    for doc_id, text in read_input_rows(small_extract, "documents", "doc_id", "text"):
        token_ids, decoded = expected(DEFAULT_TOKENIZER_FILE, text)
        serialized_ids = " ".join(map(str, token_ids))
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                sha256(serialized_ids.encode()).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_same_rows(token_digests(spark, small_extract), expected_digests)
