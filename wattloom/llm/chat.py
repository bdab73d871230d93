"""Convert conversation logs into training text.

Services often log a full snapshot of a conversation after every turn. Training on every snapshot would
duplicate the early turns, so only maximal conversations (those that are not a prefix of another) are rendered.
Each prefix has a rolling hash: the running sum of the 128-bit hashes of its numbered turns. An anti-join of
full conversation hashes against all proper prefix hashes then drops the snapshots without shuffling any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.rows import apply_text_conf_defaults
from wattloom.operators.running import RunningAggregate, with_running_aggregates
from wattloom.sources.scratch import coalesce_partitions, materialize, workspace

_PART_KEYS = ["conv_id", "part"]
_ORDER_COLUMNS = ["turn", "digest"]
_HASH_COLUMNS = ["hash_low", "hash_high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column | str) -> Column:
        """Escape turn markers in ``text`` with a zero-width space to prevent turn injection."""
        for marker in filter(None, (self.opening, self.closing)):
            text = F.replace(
                text,
                F.lit(marker),
                F.lit(marker[0] + "\N{ZERO WIDTH SPACE}" + marker[1:]),
            )
        return text


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 4096
) -> DataFrame:
    """Render conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) that are not a prefix of another.

    Conversations are compared by their ordered roles and texts. Duplicates are reduced to the one with the
    smallest id and counted in ``n_copies``. The output includes ``n_turns``, the rendered ``text`` and
    ``trained_spans``: the (start, end) character offsets of messages from trained roles, including the closing
    marker. To bound row size, each range of ``turns_per_part`` turn numbers forms one ``part``. Concatenating
    the parts in order gives the full conversation.

    A null text becomes empty, a null role becomes ``unknown`` and a null turn sorts first. Duplicate rows count
    once, and distinct rows with the same turn number are ordered by hash. Rows with a null ``conv_id`` and any
    extra columns are ignored.
    """
    apply_text_conf_defaults(turns.sparkSession)
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )
    # Repartition once so the join, deduplication and rendering share a single shuffle of the text.
    maximal_turns = turns.repartition(*_PART_KEYS).join(
        _select_maximal_parts(turns), _PART_KEYS
    )
    return _render_parts(
        maximal_turns.dropDuplicates([*_PART_KEYS, *_ORDER_COLUMNS]), template
    )


def _select_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return the part keys and ``n_copies`` of each deduplicated maximal conversation."""
    with workspace(turns.sparkSession, "chat") as store:
        digests = store(turns.select(*_PART_KEYS, *_ORDER_COLUMNS).distinct())
        numbered_turns = with_running_aggregates(
            digests,
            "conv_id",
            _ORDER_COLUMNS,
            F.col("part"),
            position=RunningAggregate("sum", F.lit(1), "before"),
        )
        hash_exprs = {
            name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(19)")
            for name in _HASH_COLUMNS
        }
        turn_hashes = store(
            numbered_turns.select(
                *_PART_KEYS,
                "position",
                *(expr.alias(name) for name, expr in hash_exprs.items()),
            )
        )

        prefix_aggs = {
            f"prefix_{name}": RunningAggregate("sum", name, "before")
            for name in _HASH_COLUMNS
        }
        prefix_hashes = (
            with_running_aggregates(
                turn_hashes, "conv_id", ["position"], F.col("part"), **prefix_aggs
            )
            .select(*prefix_aggs)
            .toDF(*_HASH_COLUMNS)
        )
        conv_hashes = turn_hashes.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in _HASH_COLUMNS)
        )
        distinct_convs = conv_hashes.groupBy(*_HASH_COLUMNS).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
        maximal_convs = distinct_convs.join(
            prefix_hashes.distinct(), _HASH_COLUMNS, "left_anti"
        ).select("conv_id", "n_copies")
        return materialize(
            coalesce_partitions(
                turn_hashes.select(*_PART_KEYS)
                .distinct()
                .join(maximal_convs, "conv_id")
            ),
            "conversations",
        )


def _render_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(F.lit(template.opening), template.defused("role"), F.lit("\n"))
    end = F.col("end")
    turns = turns.withColumn(
        "piece",
        F.concat(header, template.defused("text"), F.lit(f"{template.closing}\n")),
    )
    turns = turns.withColumn(
        "end",
        F.sum(F.length("piece")).over(
            Window.partitionBy(*_PART_KEYS).orderBy(*_ORDER_COLUMNS)
        ),
    )
    span = F.struct(
        (end - F.length("piece") + F.length(header)).alias("start"),
        (end - 1).alias("end"),
    )
    is_trained = F.col("role").isin(*template.trained_roles)
    return turns.groupBy(*_PART_KEYS, "n_copies").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(is_trained, span))).alias("trained_spans"),
    )
