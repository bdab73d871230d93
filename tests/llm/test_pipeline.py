"""Test the pipeline on synthetic documents, and every query on an empty corpus."""

import inspect

import pytest

import corpus_pipeline
from tests.llm.corpus import modify_words, generate_text, write_corpus
from wattloom.llm import queries
from wattloom.llm.corpus import read_table
from wattloom.sources.scratch import materialize

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150, 300) for doc_id in range(40)}
    footer = generate_text(100, 12, 300)
    item_text = generate_text(101, 30, 300)
    texts = {
        doc_id: f"{text}\n{footer} {doc_id}" for doc_id, text in clean_texts.items()
    }
    # Synthetic cases: garbled or missing text, a footer-only document, duplicates, and benchmark contamination.
    texts |= {
        50: clean_texts[1].replace(" ", "### "),
        51: None,
        52: "",
        60: f"{footer} 60",
    }
    texts |= {
        70: clean_texts[2],
        71: modify_words(clean_texts[3], 70),
        80: f"{generate_text(80, 100, 300)} {item_text}",
        None: generate_text(90, 150, 300),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows + rows[:2],
        labels=[(doc_id, 1, 0) for doc_id in range(20)],
        benchmark=[(0, item_text)],
    )

    docs_df, expected_ids = read_table(spark, corpus_dir, "documents"), set(texts)
    *filter_stages, (_, encoding_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{50, 51, 52}, {60}, {70, 71}, {80}], strict=True
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, expected_ids = result_df, expected_ids - dropped_ids
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert all(
        docs_by_id[doc_id] == (clean_texts[doc_id], len(clean_texts[doc_id]))
        for doc_id in range(1, 40)
    )
    encoded_rows = encoding_stage(spark, docs_df, corpus_dir).collect()
    assert len(encoded_rows) == len(expected_ids) and all(
        row.n_tokens == len(row.token_ids) >= 150 for row in encoded_rows
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
