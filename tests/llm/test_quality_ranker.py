import random

import numpy as np

from corkwise.llm import quality_ranker
from corkwise.sources.tables import create_local_table
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import rows

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(25)),
)


def labels(spark, pairs):
    return create_local_table(spark, pairs, "doc_id long, quality int")


def test_held_out_accuracy_with_edge_case_rows(spark, at_any_size):
    texts = [
        (i, TEXT_CORRUPTIONS[i % 3](prose(i)) if i % 5 == 0 else prose(i, 20 + i))
        for i in range(400)
    ]
    train_labels = [(i, int(i % 5 > 0)) for i in range(200)] + [
        (200, None),
        (None, 1),
        (777, 0),
    ]
    scored_df = quality_ranker.classify_by_labels(
        documents(spark, texts + make_edge_case_rows()), labels(spark, train_labels)
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(texts + make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    predictions = {row.doc_id: row.predicted for row in scored_rows}
    assert np.mean([predictions[i] == (i % 5 > 0) for i in range(200, 400)]) >= 0.98


def test_recovers_ranking_from_noisy_preferences(spark):
    rng = random.Random(0)
    features_df = quality_ranker.text_features(
        documents(spark, [(i, prose(i) + "#" * i) for i in range(200)])
    )
    comparisons = [rng.sample(range(0, 200, 2), 2) for _ in range(1500)]
    pairs = [
        (a, b) if rng.random() < 1 / (1 + np.exp((a - b) / 30)) else (b, a)
        for a, b in comparisons
    ]
    weights = quality_ranker.fit(
        features_df, create_local_table(spark, pairs, "winner long, loser long")
    )
    held_out = np.array(
        rows(
            quality_ranker.predict_strengths(
                features_df.where("doc_id % 2 = 1"), weights
            )
        )
    )
    assert np.corrcoef(held_out.T)[0, 1] < -0.95


def test_quantile_cutoff_is_exact_and_keeps_ties(spark):
    ranked_df = spark.range(100).selectExpr(
        "id AS doc_id", "double(least(id, 60)) AS strength"
    )

    def count_accepted(quantile):
        cutoff = quality_ranker.quantile_cutoff(ranked_df, quantile)
        return quality_ranker.classify(ranked_df, cutoff).where("predicted = 1").count()

    assert [count_accepted(quantile) for quantile in (0, 0.25, 0.8)] == [100, 75, 40]


def test_empty_tables(spark):
    assert quality_ranker.classify_by_labels(
        documents(spark, []), labels(spark, [(1, 1)])
    ).isEmpty()
    scored_df = quality_ranker.classify_by_labels(
        documents(spark, [(1, "text")]), labels(spark, [])
    )
    assert rows(scored_df.select("score", "predicted")) == [(0.5, 1)]
