"""Toxicity scores from a convolutional classifier, with a decision threshold for each language."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.rows import (
    DOC_KEY,
    broadcast_if_small,
    get_input_column,
    to_result_df,
    to_working_df,
)
from wattloom.llm.text_cnn import TextCnn, train
from wattloom.sources.scratch import (
    Materializer,
    coalesce_partitions,
    materialize,
    workspace,
)

# Hold out about 1 in N labelled documents from training, so that even a small corpus has calibration data.
_HOLDOUT_MODULUS = 10


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_example_bytes: int = 48 << 20,
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, its language's ``threshold``, and ``flagged``.

    The classifier uses text as its only feature. It is trained on a sample of the documents in ``labels``
    (``doc_id``, ``toxic`` 0 or 1), bounded by ``max_examples`` and ``max_example_bytes``, and its fixed-size
    weights are then broadcast. All other labelled documents are used to calibrate a threshold for each ``lang``.

    Every row is scored, with null text treated as empty. A null ``lang`` forms its own group, and languages
    without toxic examples get a threshold of 0.5. Null labels are ignored, and conflicting labels resolve to
    toxic. Unless the training sample contains both classes, all texts get the same score. Other columns pass
    through, unless replaced by an output column of the same name.
    """
    rows = to_working_df(docs).withColumn(
        "language", F.xxhash64(get_input_column(docs, "lang"))
    )
    with workspace(docs.sparkSession, "toxicity") as store:
        valid_labels = labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
        )
        valid_labels = store(
            valid_labels.groupBy("doc_id").agg(
                F.max("toxic").alias("toxic"), F.xxhash64("doc_id").alias("lot")
            )
        )
        matched_labels = valid_labels.join(rows, "doc_id", "left_semi")
        train_labels = store(
            matched_labels.filter(F.pmod("lot", F.lit(_HOLDOUT_MODULUS)) > 0)
            .orderBy("lot")
            .limit(max_examples)
        )
        weights = docs.sparkSession.sparkContext.broadcast(
            vars(_fit(rows, train_labels, max_example_bytes, store))
        )

        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = TextCnn(**weights.value)
            for texts in batches:
                yield pa.array(model.probabilities(texts))

        holdout = rows.join(
            broadcast_if_small(
                store(valid_labels.join(train_labels, "doc_id", "left_anti"))
            ),
            "doc_id",
        )
        predictions = holdout.select(
            *DOC_KEY, "language", "toxic", predict_toxicity("text").alias("score")
        ).distinct()
        thresholds = materialize(
            coalesce_partitions(calibrate_thresholds(predictions)), "thresholds"
        )
    scored = rows.withColumn("score", predict_toxicity("text")).join(
        broadcast_if_small(thresholds), "language", "left"
    )
    threshold = F.coalesce("threshold", F.lit(0.5))
    return to_result_df(
        scored, docs, "score", threshold=threshold, flagged=F.col("score") >= threshold
    )


def calibrate_thresholds(predictions: DataFrame) -> DataFrame:
    """Return a decision ``threshold`` for each ``language``, given rows with a ``score`` and a ``toxic`` label.

    Grid search in steps of 0.01 to maximize the F1 score minus a penalty for distance from 0.5. The penalty
    shrinks at the same rate as the F1 standard error, so that a few toxic examples cannot move a threshold far.
    """
    histogram = predictions.groupBy(
        "language", "toxic", F.floor(100 * F.col("score")).alias("reached")
    ).count()
    candidates = histogram.withColumn(
        "percent", F.explode(F.sequence(F.lit(1), F.lit(99)))
    )
    flagged = (F.col("reached") >= F.col("percent")).cast("int")
    toxic = F.col("toxic")
    count = F.col("count")
    f1 = (
        2
        * F.sum(count * flagged * toxic)
        / F.greatest(F.sum(count * (flagged + toxic)), F.lit(1))
    )
    penalty = (
        F.abs(F.col("percent") - 50)
        / 50
        / F.sqrt(F.greatest(F.sum(count * toxic), F.lit(1)))
    )
    metrics = candidates.groupBy("language", "percent").agg(
        (f1 - penalty).alias("rating")
    )
    return metrics.groupBy("language").agg(
        (F.max_by("percent", F.struct("rating", "percent")) / 100).alias("threshold")
    )


def _fit(
    rows: DataFrame, train_labels: DataFrame, max_bytes: int, store: Materializer
) -> TextCnn:
    """Train on the sampled documents in ``doc_id`` hash order, skipping any that exceed the remaining byte budget."""
    texts = (
        rows.join(F.broadcast(train_labels), "doc_id")
        .groupBy("lot", "toxic")
        .agg(F.max("text").alias("text"))
    )
    sample, skipped_hashes = store(texts), []
    for id_hash, size in sorted(sample.select("lot", F.octet_length("text")).collect()):
        if size > max_bytes:
            skipped_hashes.append(id_hash)
        else:
            max_bytes -= size
    examples = (
        sample.filter(~F.col("lot").isin(skipped_hashes)).toArrow().sort_by("lot")
    )
    return train(examples["text"].combine_chunks(), examples["toxic"].to_pylist())
