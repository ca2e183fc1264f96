"""Detect and redact PII using only built-in Spark functions, without a shuffle.

Valid email addresses, IPv4 addresses, card numbers and international phone numbers are always
detected (`certain_spans`). High-recall patterns generate additional candidate spans, which may
overlap. Boosted trees score the candidates on format and context, and a candidate is accepted if
its calibrated probability meets a threshold tuned on held-out examples.

A null or empty text has no spans and is left unchanged, and long texts are not truncated. Each row
is processed independently, including duplicates and rows with a null id. The probability threshold
is inclusive. A candidate contained in a certain span is redundant and is dropped, and overlapping
spans are redacted as one. Empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.llm.boosting import BoostedTrees, FeatureCounts
from corkwise.llm.corpus import restore_documents, select_texts, document_struct
from corkwise.llm.expressions import expand_struct, let, running
from corkwise.llm.pii_candidates import (
    CERTAIN_PATTERNS,
    POSSIBLE_PATTERNS,
    find_candidates,
    features,
    is_valid,
)

_SPAN_FIELDS = ("start", "rank", "end", "kind", "first_byte", "end_byte")


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees and the probability threshold for redacting a candidate span."""

    trees: BoostedTrees
    threshold: float


def train(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 200_000
) -> PiiModel:
    """Train a model on annotated texts: `doc_id`, `text`, and `spans` with `start` and `end`.

    A candidate span is positive if an annotation contains it. Up to `max_candidates` are sampled
    by hash: two thirds for training and the rest for calibration. The threshold is the lowest
    value of at least 0.5 that reaches the target `precision` on the held-out set.
    """
    candidate = F.col("found")
    texts = select_texts(examples, F.col("spans"))
    candidates = texts.withColumn(
        "found", F.explode(find_candidates(F.col("text"), POSSIBLE_PATTERNS))
    )
    is_pii = F.exists(
        "spans",
        lambda span: (span.start <= candidate.start) & (candidate.end <= span.end),
    )
    sample = candidates.select(
        F.xxhash64("text", candidate.start, candidate.kind).alias("draw"),
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"),
        features(candidate).alias("features"),
        is_pii.eqNullSafe(True).alias("label"),
    )
    sample = (
        sample.orderBy("draw").limit(max_candidates).groupBy("held_out", "features")
    )
    rows = sorted(
        sample.agg(F.count_if("label"), F.count_if(~F.col("label"))).collect()
    )
    splits = [
        [row[1:] for row in rows if row.held_out == is_held_out]
        for is_held_out in (False, True)
    ]
    if not all(splits):
        raise ValueError(
            "The examples hold too few candidate spans to train and calibrate on"
        )
    training, held_out = (
        FeatureCounts(*map(np.array, zip(*split))) for split in splits
    )
    trees = BoostedTrees.fit(training).calibrated(held_out)
    return PiiModel(
        trees,
        _select_threshold(trees.probabilities(held_out.features), held_out, precision),
    )


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Detect PII spans, returning one row per document.

    The columns are `doc_id`, `certain_spans`, `spans` (all detections) and `document` (the input
    row). Each span has `kind`, `start` and `end` (code points, end exclusive), and the equivalent
    byte offsets. Spans are sorted by start, then by the rank of their kind.
    """

    def to_span(candidate: Column, rank_offset: int = 0) -> Column:
        span = F.struct(*[candidate[name].alias(name) for name in _SPAN_FIELDS])
        return span.withField("rank", candidate.rank + rank_offset)

    def featurize(candidate: Column) -> Column:
        return F.struct(
            to_span(candidate, len(CERTAIN_PATTERNS)).alias("span"),
            features(candidate).alias("facts"),
        )

    text = F.col("text")
    certain_spans = F.transform(
        F.filter(find_candidates(text, CERTAIN_PATTERNS), is_valid),
        lambda x: to_span(x),
    )
    candidates = F.transform(find_candidates(text, POSSIBLE_PATTERNS), featurize)
    matches = F.struct(
        F.sort_array(certain_spans).alias("certain_spans"), candidates.alias("proposed")
    )
    scanned_docs = select_texts(docs, document_struct()).select(
        "doc_id", expand_struct(matches), "document"
    )

    probability_sql = model.trees.sql(lambda feature: f"found.facts[{feature}]")
    accepted_spans = F.expr(
        f"filter(proposed, found -> {probability_sql} >= {model.threshold!r}D).span"
    )
    spans = _combine_spans(F.col("certain_spans"), accepted_spans)
    return scanned_docs.select(
        "doc_id", "certain_spans", spans.alias("spans"), "document"
    )


def redact(detections: DataFrame) -> DataFrame:
    """Return the input rows of `find_personal_data` with spans replaced by tags like `[EMAIL]`."""
    spans = F.col("spans")

    def redact_text(inputs: Column) -> Column:
        text_bytes, max_ends = inputs.data, inputs.reached

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substr(
                text_bytes,
                (prev_end + 1).cast("int"),
                (span.first_byte - prev_end).cast("int"),
            )
            segment = F.concat(
                gap.cast("string"), F.lit("["), F.upper(span.kind), F.lit("]")
            )
            return F.when(span.first_byte >= prev_end, segment)

        suffix = F.substr(
            text_bytes, (F.element_at(max_ends, -1) + 1).cast("int")
        ).cast("string")
        return F.concat_ws("", F.transform(spans, redact_segment), suffix)

    # Slice as binary: the cost scales with slice length, whereas for strings it scales with offset.
    inputs = F.struct(
        F.col("document.text").cast("binary").alias("data"),
        running(spans.end_byte, F.greatest).alias("reached"),
    )
    return restore_documents(
        detections, F.when(F.size(spans) > 0, let(inputs, redact_text))
    )


def _select_threshold(
    probabilities: np.ndarray, held_out: FeatureCounts, precision: float
) -> float:
    for threshold in sorted({0.5, *probabilities[probabilities > 0.5].tolist()}):
        true_positives, false_positives = (
            counts[probabilities >= threshold].sum() for counts in held_out[1:]
        )
        if true_positives >= precision * (true_positives + false_positives):
            return threshold
    return 1.0


def _combine_spans(certain_spans: Column, accepted_spans: Column) -> Column:
    """Combine and sort the spans, dropping accepted candidates contained in a preceding span."""

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return (
                    (span.rank < len(CERTAIN_PATTERNS))
                    | (i == 0)
                    | (span.end > F.get(max_ends, i - 1))
                )

            return F.filter(sorted_spans, should_keep)

        return let(running(sorted_spans.end, F.greatest), filter_spans)

    return let(F.sort_array(F.concat(certain_spans, accepted_spans)), drop_contained)
