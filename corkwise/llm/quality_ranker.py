"""Document quality ranking from pairwise preferences (Bradley and Terry, 1952).

A document's Bradley-Terry *strength* is a weighted sum of features derived only from its text. The
probability that one document is preferred to another is the logistic function of their strength
difference, so the weights minimise the logistic loss on feature differences. Documents are then
filtered at an exact quantile of the strengths.

Null or empty texts have all-zero features and are scored normally; long texts are not truncated.
Every input row is scored, including duplicates and rows with a null id. Null labels and pairs that
reference an unknown document are ignored. With no pairs, all strengths are equal. A strength equal
to the cutoff scores 0.5 and is kept. Empty input produces empty output.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.llm import arrays
from corkwise.llm.boosting import sigmoid
from corkwise.llm.corpus import select_texts
from corkwise.operators.joins import lookup_join
from corkwise.operators.numbering import with_row_number
from corkwise.session import ship_package
from corkwise.sources.scratch import scratch_table

_CHUNK_BYTES = 2 << 20
_RIDGE = 1e-3
# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".?",
    ",;:",
    "!",
    "#*$%&",
    "|<>{}[]=_~^\\",
)
_IN_CLASS = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    float,
)
N_FEATURES = 2 * (len(_BYTE_CLASSES) + 7)


def text_features(docs: DataFrame) -> DataFrame:
    """Materialise `doc_id` and `features` as a scratch table for all downstream steps."""
    ship_package(docs.sparkSession)
    return scratch_table(
        select_texts(docs).mapInArrow(
            _extract_features, "doc_id long, features array<float>"
        )
    )


def pairs_from_labels(labels: DataFrame) -> DataFrame:
    """Build (`winner`, `loser`) preference pairs from `doc_id` and `quality` (1 good, 0 bad).

    Each majority-class document is paired with a minority-class one, round-robin in hash order.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    numbered = with_row_number(
        _valid_labels(labels), "turn", sort_keys, by=["quality"], after=-1
    )
    class_counts = {0: 0, 1: 0} | dict(numbered.groupBy("quality").count().collect())
    join_key = (F.col("turn") % max(1, min(class_counts.values()))).alias("turn")
    docs_by_class = {
        quality: numbered.where(F.col("quality") == quality).select(
            join_key, F.col("doc_id").alias(name)
        )
        for quality, name in enumerate(["loser", "winner"])
    }
    minority, majority = sorted(class_counts, key=class_counts.get)
    return lookup_join(
        docs_by_class[majority], docs_by_class[minority], ["turn"], "inner"
    ).select("winner", "loser")


def fit(features: DataFrame, pairs: DataFrame, max_pairs: int = 100_000) -> list[float]:
    """Fit the feature weights on a hash-based sample of at most `max_pairs` pairs."""
    sample = (
        pairs.select("winner", "loser")
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    sample = scratch_table(sample)
    for side in ("winner", "loser"):
        joined = lookup_join(features.toDF(side, f"of_{side}"), sample, [side], "inner")
        sample = scratch_table(
            joined.groupBy(sample.columns).agg(F.min(f"of_{side}").alias(f"of_{side}"))
        )
    table = sample.toArrow()
    winner_features, loser_features = (
        table[side].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
        for side in ("of_winner", "of_loser")
    )
    return _minimise_loss(winner_features.astype(float) - loser_features).tolist()


def predict_strengths(features: DataFrame, weights: list[float]) -> DataFrame:
    """Return `doc_id` and `strength`, the weighted sum of the document's features."""
    terms = (
        F.col("features")[i].cast("double") * weight for i, weight in enumerate(weights)
    )
    return features.select("doc_id", sum(terms).alias("strength"))


def quantile_cutoff(ranked: DataFrame, drop_fraction: float) -> float:
    """Return the strength midway between the bottom `drop_fraction` of documents and the rest."""
    n_dropped = round(drop_fraction * ranked.count())
    numbered = with_row_number(ranked.select("strength"), "place", ["strength"])
    boundary_rows = numbered.where(F.col("place").isin(n_dropped, n_dropped + 1))
    return boundary_rows.agg(F.avg("strength")).first()[0] or 0.0


def classify(ranked: DataFrame, cutoff: float) -> DataFrame:
    """Add `score` (the probability of outranking a document at the cutoff) and `predicted`."""
    score = 1 / (1 + F.exp(cutoff - F.col("strength")))
    return ranked.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def classify_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify all documents. The cutoff drops as many labelled documents as are labelled bad."""
    features = text_features(docs)
    labelled = scratch_table(
        lookup_join(features, scratch_table(_valid_labels(labels)), ["doc_id"], "inner")
    )
    weights = fit(labelled.drop("quality"), pairs_from_labels(labelled))
    bad_fraction = labelled.agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0
    cutoff = quantile_cutoff(predict_strengths(labelled, weights), bad_fraction)
    return classify(predict_strengths(features, weights), cutoff)


def _valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.where("quality IN (0, 1)")
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )


def _minimise_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise mean logistic loss by Newton's method with an L2 penalty on standardised weights."""
    weights = np.zeros(N_FEATURES)
    if not len(differences):
        return weights
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 0.01
    design, step = differences / scale, np.ones(1)
    while np.abs(step).max() > 1e-8:
        error_prob = sigmoid(-design @ weights)
        curvature = error_prob * (1 - error_prob) / len(design)
        hessian = design.T * curvature @ design + _RIDGE * np.eye(N_FEATURES)
        step = np.linalg.solve(
            hessian, error_prob @ design / len(design) - _RIDGE * weights
        )
        # This damping decreases the logistic loss at every step (Bach, 2010), ensuring convergence.
        max_logit_change = np.abs(design @ step).max() + 1e-12
        weights += step * np.log1p(max_logit_change) / max_logit_change
    return weights / scale


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches_by_size(batches, _CHUNK_BYTES):
        words = arrays.split_words(chunk["text"])
        encoded_docs = zip(
            arrays.as_bytes(chunk["text"]), np.split(words.codes, words.offsets[1:-1])
        )
        ratios = np.array([_text_ratios(data, codes) for data, codes in encoded_docs])
        features = np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32)
        feature_lists = pa.ListArray.from_arrays(
            N_FEATURES * np.arange(len(chunk) + 1), features.ravel()
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "features": feature_lists})


def _text_ratios(data: bytes, words: np.ndarray) -> list[float]:
    """Compute the byte-class, repetition and length features of one text, each in [0, 1]."""
    n_bytes = max(len(data), 1)
    n_words = max(len(words), 1)
    counts = np.unique(words, return_counts=True)[1]
    bigrams = np.sort(words[:-1].astype(np.int64) << 32 | words[1:])
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        *np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        @ _IN_CLASS
        / n_bytes,
        (len(words) - len(counts)) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(words[:-1] == words[1:]) / n_words,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        len(words) / (len(words) + 10),
        len(words) / (len(words) + 100),
    ]
