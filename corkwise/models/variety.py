"""Predict a review's grape variety from its tasting note."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.models.holdout import HeldOutQuality, Predictions
from corkwise.models.notes import labelled_notes
from corkwise.operators.joins import lookup_join
from corkwise.session import max_broadcast_bytes, ship_package
from corkwise.sources.scratch import checkpoint

# Every note is scored against every variety, so the variety list is broadcast and must be capped.
_MAX_VARIETIES = 200_000
_MAX_SCORES_PER_BATCH = 1 << 17


class _NaiveBayesModel(NamedTuple):
    """Sorted variety ids, their training note and word totals per fold, and common-word counts."""

    labels: np.ndarray
    notes: np.ndarray
    words: np.ndarray
    widespread: pa.Table
    smoothing: float


def predict_varieties(
    reviews_df: DataFrame, folds: int = 5, smoothing: float = 1000.0
) -> Predictions:
    """Return each review's `predicted_variety_id` and the model's `confidence` in it.

    The model is multinomial naive Bayes on all words, with Dirichlet smoothing (Zhai and Lafferty,
    2001): each variety gets `smoothing` pseudo-counts following the corpus word distribution. This
    prevents spurious predictions of rare varieties, and means only non-zero (word, variety) counts
    are needed. Counts for the words shared by the most varieties are broadcast up to the size
    limit, the rest are joined to the notes, and all notes are scored in one pass.
    """
    spark = reviews_df.sparkSession
    ship_package(spark)
    notes_df = labelled_notes(reviews_df, "variety_id", folds)
    labelled_df = notes_df.where(F.isnotnull("label"))

    def sum_over_training_folds(value: Column) -> Column:
        return F.array(
            *[F.sum(value * (F.col("fold") != k).cast("int")) for k in range(folds)]
        )

    class_totals = labelled_df.groupBy("label").agg(
        *map(sum_over_training_folds, (F.lit(1), F.size("words")))
    )
    class_totals = class_totals.orderBy("label").limit(_MAX_VARIETIES + 1).toArrow()
    if len(class_totals) > _MAX_VARIETIES:
        raise ValueError(f"Cannot choose among more than {_MAX_VARIETIES} varieties")

    words_df = labelled_df.select("label", "fold", F.explode("words").alias("word"))
    word_counts_df = words_df.groupBy("word", "label").agg(
        sum_over_training_folds(F.lit(1)).alias("counts")
    )
    word_counts_df = checkpoint(
        word_counts_df.groupBy("word").agg(
            F.collect_list(F.struct("label", "counts")).alias("uses")
        )
    )
    min_varieties = _min_varieties_to_broadcast(word_counts_df, folds)
    broadcast_counts = word_counts_df.where(F.size("uses") >= min_varieties).toArrow()
    model = _NaiveBayesModel(
        class_totals[0].to_numpy(),
        *(_to_matrix(class_totals[i], folds) for i in (1, 2)),
        broadcast_counts,
        smoothing,
    )

    predictions_df = _join_non_broadcast_counts(
        notes_df, word_counts_df, min_varieties
    ).mapInArrow(
        partial(_predict_batches, spark.sparkContext.broadcast(model)),
        "review_id long, variety_id long, predicted_variety_id long, confidence double, label long",
    )
    predictions_df = checkpoint(predictions_df)
    return Predictions(
        predictions_df.drop("label"), _evaluate_predictions(predictions_df)
    )


def _min_varieties_to_broadcast(word_counts_df: DataFrame, folds: int) -> int:
    """Return the lowest varieties-per-word cutoff that keeps the broadcast within its limit."""
    estimated_bytes = F.sum(F.octet_length("word") + F.size("uses") * (12 + 8 * folds))
    remaining_bytes = max_broadcast_bytes(word_counts_df.sparkSession)
    for n_varieties, required_bytes in sorted(
        word_counts_df.groupBy(F.size("uses")).agg(estimated_bytes).collect(),
        reverse=True,
    ):
        remaining_bytes -= required_bytes
        if remaining_bytes < 0:
            return n_varieties + 1
    return 1


def _join_non_broadcast_counts(
    notes_df: DataFrame, word_counts_df: DataFrame, min_varieties: int
) -> DataFrame:
    """Add `others`, the per-variety counts for each note's non-broadcast words."""
    if min_varieties == 1:
        return notes_df.withColumn(
            "others", F.lit(None).cast(f"array<{dict(word_counts_df.dtypes)['uses']}>")
        )
    words_df = notes_df.select("review_id", F.explode("words").alias("word"))
    matched_df = lookup_join(
        words_df,
        word_counts_df.where(F.size("uses") < min_varieties),
        ["word"],
        "inner",
    )
    non_broadcast_df = matched_df.groupBy("review_id").agg(
        F.collect_list("uses").alias("others")
    )
    return notes_df.join(non_broadcast_df, "review_id", "left")


def _to_matrix(lists: pa.Array | pa.ChunkedArray, folds: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), float).reshape(-1, folds)


def _predict_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    chunk_size = max(_MAX_SCORES_PER_BATCH // max(len(model.labels), 1), 1)
    for batch in batches:
        vocab_idx = pc.index_in(batch["words"].values, model.widespread["word"])
        batch = batch.append_column(
            "found", pa.ListArray.from_arrays(batch["words"].offsets, vocab_idx)
        )
        for fold in range(model.notes.shape[1]):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            for start in range(0, len(fold_batch), chunk_size):
                chunk = fold_batch.slice(start, chunk_size)
                columns = [
                    chunk["review_id"],
                    chunk["variety_id"],
                    *_predict_top_variety(model, fold, chunk),
                    chunk["label"],
                ]
                names = [
                    "review_id",
                    "variety_id",
                    "predicted_variety_id",
                    "confidence",
                    "label",
                ]
                yield pa.record_batch(columns, names)


def _predict_top_variety(
    model: _NaiveBayesModel, fold: int, batch: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    """Return each note's most likely variety and its posterior probability."""
    if not model.notes[:, fold].any():
        return pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.float64())
    vocab_idx = batch["found"].flatten()
    unique_vocab_idx, word_idx = np.unique(vocab_idx.drop_null(), return_inverse=True)
    note_idx = np.asarray(
        batch["found"].value_parent_indices().filter(vocab_idx.is_valid())
    )
    doc_term_matrix = np.zeros((len(batch), len(unique_vocab_idx)))
    doc_term_matrix[note_idx, word_idx] = 1
    scores = doc_term_matrix @ _log_likelihood_ratios(
        model, fold, model.widespread["uses"].take(unique_vocab_idx).combine_chunks()
    )
    joined_counts = batch["others"]
    np.add.at(
        scores,
        np.asarray(joined_counts.value_parent_indices()),
        _log_likelihood_ratios(model, fold, joined_counts.flatten()),
    )
    with np.errstate(divide="ignore"):
        scores += np.log(model.notes[:, fold])

    confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    is_blank = ~np.asarray(batch["has_note"])
    predicted_labels = model.labels[scores.argmax(axis=1)]
    return pa.array(predicted_labels, mask=is_blank), pa.array(
        confidence, mask=is_blank
    )


def _log_likelihood_ratios(
    model: _NaiveBayesModel, fold: int, word_counts: pa.ListArray
) -> np.ndarray:
    """Return log(P(word | variety) / P(word)) for each given word and each variety."""
    entries = word_counts.flatten()
    class_totals = model.words[:, fold]
    counts = np.zeros((len(word_counts), len(model.labels)))
    variety_idx = model.labels.searchsorted(entries.field("label"))
    indices = np.asarray(word_counts.value_parent_indices()), variety_idx
    counts[indices] = _to_matrix(entries.field("counts"), model.words.shape[1])[:, fold]
    corpus_counts = counts.sum(axis=1, keepdims=True)
    scaled_counts = counts * class_totals.sum() / np.maximum(corpus_counts, 1)
    # Words that are out of vocabulary for this fold's model contribute zero.
    return (corpus_counts > 0) * np.log(
        (scaled_counts + model.smoothing) / (class_totals + model.smoothing)
    )


def _evaluate_predictions(predictions_df: DataFrame) -> HeldOutQuality:
    label_counts_df = (
        predictions_df.where(F.isnotnull("label"))
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(predicted_variety_id = label) AS correct"),
        )
    )
    total = F.coalesce(F.sum("n"), F.lit(0))
    accuracies = [
        F.try_divide(n_correct, total) for n_correct in (F.sum("correct"), F.max("n"))
    ]
    return HeldOutQuality(
        "variety", "accuracy", *label_counts_df.agg(total, *accuracies).first()
    ).logged()
