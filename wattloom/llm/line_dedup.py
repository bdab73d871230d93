"""Remove boilerplate lines, including variants that differ in a date, name or counter.

Lines are parsed into templates using the fixed-depth tree from He et al., "Drain: An Online Log Parsing
Approach with Fixed Depth Tree" (2017). A line's token count and leading tokens determine its leaf. Drain merges
a leaf's lines sequentially; this module uses token frequencies per position instead, so templates are independent
of row order and no leaf has to be processed in a single task. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.rows import (
    DOC_KEY,
    is_broadcastable,
    join_results,
    evaluate_once,
    get_input_column,
    to_result_df,
    split_words,
    to_working_df,
)
from wattloom.sources.scratch import (
    Materializer,
    coalesce_partitions,
    materialize,
    workspace,
)

# A token is constant if it occurs at the same position more than once and in at least this percentage of a leaf's lines.
CONSTANT_PERCENT = 10

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s\d]++(?!\S)"
_SHAPE_KEYS = ["leaf", "shape"]
_TEMPLATE_KEYS = ["leaf", "template"]


@dataclass(frozen=True)
class TemplateRule:
    """A line is boilerplate if its template occurs in at least ``min_documents`` documents.

    Tokens containing a digit are masked as variables, unless the line has no other tokens. The first ``depth``
    tokens select the leaf. Within a leaf, lines that match the majority in at least ``min_percent`` of their
    tokens share a template. Any other line with that percentage of constant tokens uses those as its template,
    and the remaining lines only match their own duplicates. With ``keep_first``, a template's lines are retained
    in the document with the smallest id, so one copy of widely duplicated text is preserved.
    """

    min_documents: int = 10
    depth: int = 3
    min_percent: int = 60
    keep_first: bool = True


DEFAULT_RULE = TemplateRule()


def remove_template_lines(
    docs: DataFrame, rule: TemplateRule = DEFAULT_RULE
) -> DataFrame:
    """Remove boilerplate from ``text``, and add ``n_lines`` (the original non-blank line count) and ``n_removed_lines``.

    Every row is returned, even if all its lines are removed. Blank lines, null texts and rows with a null id are
    unchanged. Rows with the same id count as one document. Input columns are preserved unless an output column
    has the same name.
    """
    return to_result_df(
        _with_boilerplate_line_numbers(docs, rule),
        docs,
        text=_strip_boilerplate_lines(docs),
        n_lines=_count_non_blank_lines().cast("long"),
        n_removed_lines=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    )


def drop_boilerplate(docs: DataFrame, rule: TemplateRule = DEFAULT_RULE) -> DataFrame:
    """Like ``remove_template_lines``, but adds no columns and drops rows that contain only boilerplate."""
    has_content = F.col("removed").isNull() | (
        F.size("removed") < _count_non_blank_lines()
    )
    return to_result_df(
        _with_boilerplate_line_numbers(docs, rule).filter(has_content),
        docs,
        text=_strip_boilerplate_lines(docs),
    )


def _with_boilerplate_line_numbers(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the working DataFrame with each row's boilerplate line numbers in ``removed`` (null if there are none)."""
    working_df = to_working_df(docs)
    texts = working_df.filter(F.col("doc_id").isNotNull()).select(*DOC_KEY, "text")
    with workspace(docs.sparkSession, "lines") as store:
        lines = store(_parse_lines(texts, rule.depth), bulky=True)
        frequent_leaves = store(
            lines.groupBy("leaf").count().filter(F.col("count") >= rule.min_documents)
        )
        lines = store(lines.join(frequent_leaves, "leaf", "left_semi"))
        lines = store(
            lines.join(
                store(_assign_templates(lines, texts, rule.min_percent, store)),
                _SHAPE_KEYS,
            )
        )
        doc_count = F.count_distinct("doc_id").alias("documents")
        template_stats = lines.groupBy(*_TEMPLATE_KEYS).agg(
            doc_count, F.min("doc_id").alias("first")
        )
        boilerplate = lines.join(
            store(template_stats.filter(F.col("documents") >= rule.min_documents)),
            _TEMPLATE_KEYS,
        )
        if rule.keep_first:
            boilerplate = boilerplate.filter(F.col("doc_id") != F.col("first"))
        removed_lines = boilerplate.groupBy(*DOC_KEY).agg(
            F.collect_set("line_no").alias("removed")
        )
        return join_results(
            working_df, materialize(coalesce_partitions(removed_lines), "removed-lines")
        )


def _strip_boilerplate_lines(docs: DataFrame) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    unchanged_text = F.when(F.col("removed").isNull(), get_input_column(docs, "text"))
    return unchanged_text.otherwise(
        evaluate_once(F.split("text", "\n"), join_remaining_lines)
    )


def _count_non_blank_lines() -> Column:
    return F.size(F.filter(F.split("text", "\n"), _has_token))


def _has_token(line: Column) -> Column:
    return line.rlike(r"\S")


def _tokenize_line(line: Column) -> Column:
    """Split a line into tokens, masking those that contain a digit as ``0`` unless all of them do."""
    has_variables = line.rlike(r"\d") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    return split_words(
        F.when(has_variables, F.regexp_replace(line, _TOKEN_WITH_DIGIT, "0")).otherwise(
            line
        )
    )


def _parse_lines(texts: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with hashes of its parse tree path (``leaf``) and all its tokens (``shape``)."""
    lines = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(_has_token(F.col("line"))).withColumn(
        "tokens", _tokenize_line(F.col("line"))
    )
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth))
    return lines.select(
        *DOC_KEY, "line_no", leaf.alias("leaf"), F.xxhash64("tokens").alias("shape")
    )


def _extract_shape_tokens(
    lines: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Return each shape's ``documents`` count and the hashed ``token`` at each ``position``, read from one example line."""
    example = F.min(F.struct(*DOC_KEY, "line_no")).alias("example")
    shapes = store(
        lines.groupBy(*_SHAPE_KEYS).agg(
            F.count_distinct("doc_id").alias("documents"), example
        )
    )
    shapes_agg = F.collect_list(
        F.struct(*_SHAPE_KEYS, "documents", "example.line_no")
    ).alias("wanted")
    source_docs = join_results(
        texts,
        shapes.groupBy("example.doc_id", "example.version").agg(shapes_agg),
        few=is_broadcastable(shapes),
    )
    source_docs = source_docs.filter(F.col("wanted").isNotNull()).dropDuplicates(
        DOC_KEY
    )

    def with_lines(text_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda shape: shape.withField("line", text_lines[shape["line_no"]]),
        )

    examples = source_docs.select(
        F.inline(evaluate_once(F.split("text", "\n"), with_lines))
    )
    tokens = examples.select(
        *_SHAPE_KEYS,
        "documents",
        F.posexplode(_tokenize_line(F.col("line"))).alias("position", "token"),
    )
    return tokens.withColumn("token", F.xxhash64("position", "token"))


def _assign_templates(
    lines: DataFrame, texts: DataFrame, min_percent: int, store: Materializer
) -> DataFrame:
    """Assign each shape a ``template`` id within its leaf. The majority template has id 0."""
    tokens = store(_extract_shape_tokens(lines, texts, store))
    leaf_totals = (
        tokens.filter(F.col("position") == 0)
        .groupBy("leaf")
        .agg(F.sum("documents").alias("voters"))
    )
    token_counts = (
        tokens.groupBy("leaf", "token")
        .agg(F.sum("documents").alias("votes"))
        .filter(F.col("votes") > 1)
    )
    constants = token_counts.join(store(leaf_totals), "leaf").filter(
        100 * F.col("votes") >= CONSTANT_PERCENT * F.col("voters")
    )
    is_constant = F.col("votes").isNotNull()
    in_majority = 2 * F.col("votes") > F.col("voters")

    def meets_threshold(condition: Column) -> Column:
        return 100 * F.count_if(condition) >= min_percent * F.count("*")

    template = (
        F.when(meets_threshold(in_majority), 0)
        .when(
            meets_threshold(is_constant), F.bit_xor(F.when(is_constant, F.col("token")))
        )
        .otherwise(F.col("shape"))
    )
    return (
        tokens.join(store(constants), ["leaf", "token"], "left")
        .groupBy(*_SHAPE_KEYS)
        .agg(template.alias("template"))
    )
