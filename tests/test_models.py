"""Model tests for held-out metrics, label leakage and agreement with exact solutions."""

import random
import re
import time
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corkwise.models import queries
from corkwise.models.price import predict_prices
from corkwise.models.score import predict_scores
from corkwise.models.tasters import taster_score_effects
from corkwise.models.themes import tasting_note_themes
from corkwise.models.variety import predict_varieties
from corkwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from corkwise.warehouse.model import read_warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_executed_plans,
    rows,
    settings,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return read_warehouse(spark, data_dir)


@pytest.fixture(scope="module")
def reviews(warehouse):
    return to_pandas_by_review_id(warehouse.reviews)


def to_pandas_by_review_id(df):
    return (
        df.toArrow()
        .to_pandas()
        .set_index("review_id", verify_integrity=True)
        .sort_index()
    )


def has_note(reviews):
    return reviews.description.fillna("").str.strip(" ") != ""


def test_price_model_outperforms_median_baseline(warehouse, reviews):
    result = predict_prices(warehouse)
    predictions = to_pandas_by_review_id(result.rows)
    price = reviews.price.astype(float)
    assert (
        predictions.index.equals(reviews.index)
        and (predictions.predicted_price > 0).all()
    )
    assert predictions.is_filled.equals(price.isna())
    np.testing.assert_allclose(
        predictions.filled_price, price.fillna(predictions.predicted_price)
    )
    labels = price[price > 0]
    log_mae = np.abs(np.log(predictions.predicted_price[labels.index] / labels)).mean()
    baseline_log_mae = np.abs(np.log(labels.median() / labels)).mean()
    assert log_mae <= 0.7 * baseline_log_mae
    assert result.quality[2:] == pytest.approx((len(labels), log_mae, baseline_log_mae))


def test_score_model_outperforms_mean_baseline(warehouse, reviews):
    result = predict_scores(warehouse.reviews)
    predictions = to_pandas_by_review_id(result.rows).predicted_points
    labels = reviews.points[has_note(reviews)]
    assert predictions.index.equals(reviews.index)
    assert predictions.between(labels.min(), labels.max()).all()
    rmse = np.sqrt(((predictions - labels) ** 2).mean())
    assert rmse <= 0.55 * labels.std(ddof=0)
    assert result.quality[2:] == pytest.approx(
        (labels.count(), rmse, labels.std(ddof=0))
    )


def test_variety_model_outperforms_majority_baseline_at_any_broadcast_threshold(
    warehouse, reviews
):
    result = predict_varieties(warehouse.reviews)
    predictions = to_pandas_by_review_id(result.rows)
    labels = reviews.variety_id[has_note(reviews)].dropna()
    assert predictions.predicted_variety_id.isin(labels).equals(has_note(reviews))
    assert predictions.confidence.between(0, 1).equals(has_note(reviews))
    accuracy = (predictions.predicted_variety_id[labels.index] == labels).mean()
    baseline_accuracy = labels.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.35
    assert result.quality[2:] == pytest.approx(
        (len(labels), accuracy, baseline_accuracy)
    )
    with settings(warehouse.reviews.sparkSession, {MAX_BROADCAST_BYTES: "100000"}):
        assert_same_rows(predict_varieties(warehouse.reviews).rows, result.rows)


def test_models_learn_from_rare_terms_in_large_vocabulary(spark):
    rng, records = random.Random(0), []
    for review_id in range(6000):
        variety_id, points = review_id % 200, 80 + rng.randrange(20)
        noise_terms = [f"filler{rng.randrange(10_000)}" for _ in range(12)]
        variety_terms = [
            f"{'long' * 20}{variety_id}x{i}" for i in rng.sample(range(12), 3)
        ]
        score_terms = [f"praise{points}x{i}" for i in rng.sample(range(100), 5)]
        description = " ".join(noise_terms + variety_terms + score_terms)
        records.append(
            dict(
                review_id=review_id,
                description=description,
                points=points,
                variety_id=variety_id,
            )
        )
    reviews_df = table(spark, "reviews", records)
    variety_metrics = predict_varieties(reviews_df).quality
    score_metrics = predict_scores(reviews_df).quality
    assert variety_metrics.held_out >= variety_metrics.baseline + 0.5
    assert score_metrics.held_out <= 0.65 * score_metrics.baseline


@pytest.mark.parametrize(
    "predict, group, target",
    [
        (predict_prices, "title", "price"),
        (lambda warehouse: predict_scores(warehouse.reviews), "description", "points"),
        (
            lambda warehouse: predict_varieties(warehouse.reviews),
            "description",
            "variety_id",
        ),
    ],
    ids=["price", "score", "variety"],
)
def test_no_label_leakage_within_duplicate_group(
    warehouse, reviews, predict, group, target
):
    labelled = reviews[has_note(reviews)].dropna(subset=[target])
    is_duplicate = F.col(group) == labelled[group].mode()[0]
    relabelled_df = warehouse.reviews.withColumn(
        target, F.when(is_duplicate, 81).otherwise(F.col(target))
    )
    duplicate_ids_df = warehouse.reviews.where(is_duplicate).select("review_id")
    label_derived_columns = target, "filled_price", "is_filled"
    before, after = (
        rows(
            predict(version)
            .rows.join(duplicate_ids_df, "review_id")
            .drop(*label_derived_columns)
        )
        for version in (warehouse, warehouse._replace(reviews=relabelled_df))
    )
    assert len(before) > 1
    assert_same_rows(after, before)


def test_single_label_yields_predictions_only_outside_its_duplicate_group(
    spark, tmp_path
):
    labelled_fields = {
        "title": "A",
        "description": "Plum.",
        "points": 90,
        "variety_id": 4,
    }
    records = [
        {"review_id": 1, **labelled_fields, "price": Decimal(20)},
        {"review_id": 2, "title": "A", "description": "PLUM."},
        {"review_id": 3, "title": "B", "description": "Fig.", "price": Decimal(0)},
        {"review_id": 4, "description": " "},
    ]
    input_dir = write_tables(tmp_path, reviews=records)
    for query, column, expected in [
        (queries.learned_price_imputation, "predicted_price", [None, None, 20.0, 20.0]),
        (queries.score_from_description, "predicted_points", [None, None, 90.0, 90.0]),
        (
            queries.variety_from_description,
            "predicted_variety_id",
            [None, None, 4, None],
        ),
    ]:
        predictions_df = query(spark, input_dir).select("review_id", column)
        assert_same_rows(predictions_df, list(enumerate(expected, start=1)))


@pytest.mark.parametrize(
    "tables", [generate_edge_case_tables(), {}], ids=["awkward", "empty"]
)
def test_models_handle_edge_case_and_empty_warehouses(spark, tmp_path, tables):
    input_dir = write_tables(tmp_path, **tables)
    metrics = rows(queries.model_quality(spark, input_dir))
    assert [label_count > 0 for _, _, label_count, _, _ in metrics] == [
        bool(tables)
    ] * 3
    other_queries = (
        queries.taster_score_effects,
        queries.winery_segments,
        queries.tasting_note_themes,
    )
    for query in other_queries:
        assert bool(rows(query(spark, input_dir))) == bool(tables)


@pytest.mark.parametrize("max_direct_tasters", [500, 0], ids=["direct", "iterative"])
def test_taster_effects_match_closed_form_ridge_solution(spark, max_direct_tasters):
    records = generate_edge_case_tables()["reviews"]
    valid_reviews = pd.DataFrame(records).dropna(
        subset=["points", "taster_id", "winery_id"]
    )
    design = np.hstack(
        [
            pd.get_dummies(valid_reviews[c], dtype=float)
            for c in ("taster_id", "winery_id")
        ]
    )
    mean = valid_reviews.points.mean()
    penalty = 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (valid_reviews.points - mean)
    )
    expected = [
        (
            int(taster_id),
            len(taster_reviews),
            taster_reviews.points.mean(),
            mean + effect,
        )
        for (taster_id, taster_reviews), effect in zip(
            valid_reviews.groupby("taster_id"), effects
        )
    ]
    reviews_df = table(spark, "reviews", records)
    assert_same_rows(
        taster_score_effects(reviews_df, max_direct_tasters=max_direct_tasters),
        expected,
    )


@pytest.mark.parametrize(
    "limits", [{}, {MAX_GROUP_ROWS: "2"}], ids=["even", "busy_winery"]
)
def test_iterative_taster_solver_does_not_broadcast_winery_effects(spark, limits):
    taster_winery_pairs = [
        (0, 0),
        (1, 0),
        (2, 0),
        *[(i % 3, 1 + i // 2) for i in range(40)],
    ]
    records = [
        {
            "review_id": i,
            "taster_id": taster_id,
            "winery_id": winery_id,
            "points": 80 + i * i % 19,
        }
        for i, (taster_id, winery_id) in enumerate(taster_winery_pairs)
    ]
    reviews_df = table(spark, "reviews", records)
    start_time = time.time()
    with settings(spark, {**limits, "spark.sql.ui.explainMode": "formatted"}):
        iterative_rows = rows(taster_score_effects(reviews_df, max_direct_tasters=0))
    plans = "\n".join(get_executed_plans(spark, start_time))
    assert re.search(r"\nInput .*winery_effect", plans)
    assert not re.findall(r"BroadcastExchange\nInput .*winery_effect", plans)
    assert_same_rows(iterative_rows, taster_score_effects(reviews_df))


def test_winery_segments_have_low_within_cluster_variance(spark, data_dir, reviews):
    result = (
        queries.winery_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("winery_id")
    )
    valid_reviews = reviews.dropna(subset=["winery_id", "points", "price"]).query(
        "price > 0"
    )
    wineries = valid_reviews.assign(
        log_price=np.log(valid_reviews.price.astype(float))
    ).groupby("winery_id")
    features = np.c_[
        wineries.points.mean(), wineries.log_price.mean(), np.log(wineries.size())
    ]
    np.testing.assert_allclose(
        np.c_[result.avg_points, result.avg_log_price, np.log(result.review_count)],
        features,
    )
    scaled = (features - features.mean(0)) / features.std(0)
    segment_ids = result.segment.to_numpy()
    assert set(segment_ids) == set(range(6))
    centroids = np.array(
        [scaled[segment_ids == segment_id].mean(0) for segment_id in range(6)]
    )
    assert ((scaled - centroids[segment_ids]) ** 2).sum() <= 0.45 * (scaled**2).sum()
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(2).argmin(1) == segment_ids
    ).mean() >= 0.95


def test_themes_recover_synthetic_flavour_terms(spark, tmp_path):
    flavours = {
        "Malbec": ["plum", "violet", "cocoa"],
        "Riesling": ["lime", "slate", "white peach"],
    }
    rng, records = random.Random(0), []
    for variety_id, terms in enumerate(flavours.values()):
        for _ in range(150):
            first_term, second_term = rng.sample(terms, 2)
            adjectives = " ".join(
                rng.sample(["fine", "bold", "soft", "long", "dry", "rich"], 3)
            )
            description = f"A {adjectives} wine with {first_term} and {second_term}."
            records.append(
                {
                    "variety_id": variety_id,
                    "description": description,
                    "price": Decimal(20),
                }
            )
    records += [{"description": "Corked."}, {"description": None}]
    input_dir = write_tables(
        tmp_path,
        reviews=[{"review_id": i, **record} for i, record in enumerate(records)],
        varieties=[{"variety_id": i, "name": name} for i, name in enumerate(flavours)],
    )
    result = (
        tasting_note_themes(read_warehouse(spark, input_dir), themes=2)
        .toArrow()
        .to_pandas()
    )
    by_variety = result[result.facet == "variety"]
    assert {
        row.value: set(row.terms.split(", ")) for row in by_variety.itertuples()
    } == {name: set(terms) for name, terms in flavours.items()}
    assert list(by_variety.share) == [1, 1]
    assert list(by_variety.lift) == pytest.approx([301 / 150] * 2)
    assert sorted(result[result.facet == "all"].review_count) == [1, 150, 150]
    assert list(result[result.facet == "price"].value) == ["15 to under 30"] * 2


@pytest.mark.parametrize("terms_per_theme", [4, 600])
def test_themes_handle_single_variety_with_small_or_large_vocabulary(
    spark, tmp_path, terms_per_theme
):
    rng, records = random.Random(0), []
    for review_id in range(1200):
        theme = ("berry", "stone")[review_id % 2]
        term_ids = rng.sample(range(terms_per_theme), 3 + terms_per_theme // 30)
        description = "A wine with " + ", ".join(
            f"{theme}{term_id}" for term_id in term_ids
        )
        price = Decimal(10 + 10 * (review_id % 2))
        records.append(
            dict(
                review_id=review_id, variety_id=1, description=description, price=price
            )
        )
    warehouse = read_warehouse(spark, write_tables(tmp_path, reviews=records))
    themes_df = tasting_note_themes(warehouse, themes=2).where("facet = 'price'")
    expected = [("berry", "0 to under 15", 600), ("stone", "15 to under 30", 600)]
    assert_same_rows(
        themes_df.select(F.left("terms", F.lit(5)), "value", "review_count"), expected
    )
