"""Test boilerplate removal on synthetic templates and against a naive parse tree implementation."""

import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from wattloom.llm.line_dedup import (
    TemplateRule,
    drop_boilerplate,
    remove_template_lines,
)
from wattloom.llm.queries import texts_without_boilerplate


def shape_of(line):
    tokens = words(line)
    masked_tokens = ["0" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(tokens if set(masked_tokens) == {"0"} else masked_tokens)


def deduplicate_lines_naive(rows):
    leaves = defaultdict(lambda: defaultdict(set))
    for doc_id, text in rows:
        for shape in filter(None, map(shape_of, text.split("\n"))):
            leaves[len(shape), shape[:3]][shape].add(doc_id)
    template_doc_ids_by_shape = {(): set()}
    for leaf in leaves.values():
        field_counts = Counter(
            field
            for shape, doc_ids in leaf.items()
            for field in enumerate(shape)
            for _ in doc_ids
        )
        total_count, doc_ids_by_template = sum(map(len, leaf.values())), defaultdict(
            set
        )
        for shape, doc_ids in leaf.items():
            constant_fields = tuple(
                field
                for field in enumerate(shape)
                if field_counts[field] > 1 and 10 * field_counts[field] >= total_count
            )
            template = (
                constant_fields if 5 * len(constant_fields) >= 3 * len(shape) else shape
            )
            if 5 * sum(
                2 * field_counts[field] > total_count for field in constant_fields
            ) >= 3 * len(shape):
                template = "majority"
            template_doc_ids_by_shape[shape] = doc_ids_by_template[template]
            template_doc_ids_by_shape[shape] |= doc_ids
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids := template_doc_ids_by_shape[shape_of(line)]) < 10
            or min(doc_ids) == doc_id
        ]
        yield doc_id, sum(bool(words(line)) for line in lines), len(lines) - len(
            retained_lines
        ), "\n".join(retained_lines)


def test_removes_template_lines_and_preserves_content(spark):
    def make_page(page_number):
        author = generate_text(page_number, 1)
        body = generate_text(500 + page_number, 5)
        signature = (
            "for the weekly letter" if page_number % 2 else "without any legal warranty"
        )
        content = [
            f"In the beginning {body}",
            "",
            f"{page_number} {page_number * 7} 1.{page_number}",
        ]
        content += ["Only four pages say this"] * 3 * (page_number < 4)
        boilerplate = [
            f"Page {page_number} of 99,  updated 2024-01-{page_number}\r",
            f"Written here by {author} {signature}",
        ]
        return "\n".join([boilerplate[0], *content, boilerplate[1]]), "\n".join(content)

    rows = [(doc_id, make_page(doc_id)[0]) for doc_id in range(20)] + [
        (None, make_page(30)[0]),
        *make_edge_case_documents(),
    ]
    result_df = remove_template_lines(
        documents(spark, rows), TemplateRule(min_documents=5, keep_first=False)
    )
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_df, result_rows)
    expected = [(doc_id, make_page(doc_id)[1], 2) for doc_id in range(20)] + [
        (*row, 0) for row in rows[20:]
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in result_rows], expected
    )


def test_keeps_first_copy_of_frequent_text_and_counts_distinct_documents(spark):
    frequent_text = f"{generate_text(1, 9)}\n \n{generate_text(2, 9)}"
    duplicate_row_text = generate_text(3, 9)
    unaffected_rows = [*[(50, duplicate_row_text)] * 12, (51, None), (52, "")]
    result_df = drop_boilerplate(
        documents(
            spark,
            [*((doc_id, frequent_text) for doc_id in range(5, 15)), *unaffected_rows],
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(5, frequent_text), *unaffected_rows]
    )


def test_query_matches_naive_implementation(spark, medium_extract):
    expected = list(
        deduplicate_lines_naive(
            read_input_rows(medium_extract, "documents", "doc_id", "text")
        )
    )
    assert any(num_removed for _, _, num_removed, _ in expected)
    assert_same_rows(texts_without_boilerplate(spark, medium_extract), expected)
