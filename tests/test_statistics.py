"""Test exact statistics against NumPy and the error bounds of sampling and sketch estimates."""

from collections import Counter

import numpy as np
import pytest

from corkwise.analysis import queries
from corkwise.analysis.charts import Segment
from corkwise.analysis.cleaning import UNKNOWN, clean_reviews
from corkwise.analysis.duckdb_sql import CLEAN_REVIEWS
from corkwise.analysis.imputation import fill_with_approximate_medians
from corkwise.analysis.prices import jitter_points
from corkwise.analysis.sampling import scatter_sample
from corkwise.functions.duckdb_sql import CLEAN_REVIEWS_CTE
from corkwise.operators.bootstrap import bootstrap_band
from corkwise.operators.distributions import density_curve, histogram
from corkwise.operators.huber import fit_huber
from corkwise.operators.quantiles import box_stats
from corkwise.operators.regression import fit_line
from corkwise.operators.tally import Tally
from corkwise.quality.duckdb_sql import EXACT_DISTINCT_BY_COUNTRY
from corkwise.quality.queries import approx_distinct_by_country, approx_frequent_values
from corkwise.sources.tables import read_table, create_local_table
from corkwise.sources.versioned import VersionedTable
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, run_duckdb_query, rows, table, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def points(spark, pairs):
    return Tally.of(create_local_table(spark, pairs, "x double, y double"), "x", "y")


def query_to_pandas(folder, sql):
    return run_duckdb_query(folder, sql).to_pandas()


def test_box_stats_handles_degenerate_groups(spark, at_any_size):
    groups = {
        "one": [4.0],
        "constant": [0.1] * 7,
        "on_the_fence": [0.0, 2.0, 3.0, 4.0, 7.0],
        "whisker_in_the_box": [1.0, 1.0, 1.0, 100.0],
        None: list(np.random.default_rng(0).lognormal(size=200)),
    }
    data = [(name, v) for name, group in groups.items() for v in [*group, None]] + [
        ("gaps", None)
    ]
    tally = Tally.of(
        create_local_table(spark, data, "name string, v double"), "name", "v"
    )
    expected = [(name, *brute_force.box(group)) for name, group in groups.items()]
    assert_same_rows(box_stats(tally, "v", ["name"]), expected)


def test_histogram_and_density_match_numpy(spark, at_any_size):
    values = np.random.default_rng(0).normal(88, 3, 300).round(1)
    tally = points(spark, [(v, 0) for v in values])
    counts, edges = np.histogram(values, 7)
    bins = histogram(tally, "x", 7).select("idx", "left", "n")
    assert_same_rows(bins, list(zip(range(7), edges, counts.tolist())))

    grid = np.linspace(values.min(), values.max(), 9)
    bandwidth = values.std(ddof=1) * 300**-0.2
    kernel_sums = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).sum(axis=1)
    density = kernel_sums * (edges[1] - edges[0]) / (bandwidth * np.sqrt(2 * np.pi))
    assert_same_rows(
        density_curve(tally, "x", 9, 7), list(zip(range(9), grid, density))
    )

    assert density_curve(tally, "y", 9, 7).isEmpty()
    widened_bins = [(0, -0.5, -0.25, 0, None), (1, 0.0, 0.25, 300, None)]
    assert_same_rows(histogram(tally, "y", 2), widened_bins)


def test_regression_handles_constant_x_or_y(spark):
    constant_x = points(spark, [(87.1, 1), (87.1, 2), (87.1, 4), (None, 3)])
    assert rows(fit_line(constant_x, "x", "y")) == [(3, None, None, None)]
    assert fit_huber(constant_x, "x", "y", 10.0) == (3, None, None)
    assert bootstrap_band(constant_x, "x", "y", grid=5, resamples=10, seed=0).isEmpty()
    constant_y = points(spark, [(80, 0.1), (81, 0.1), (85, 0.1)])
    assert_same_rows(fit_line(constant_y, "x", "y"), [(3, 0.0, 0.1, None)])


@pytest.mark.parametrize(
    "pairs",
    [
        [(80, 10), (90, 30)],
        [(80, 0), (80, 1000), (90, 0), (90, 1000)],
        [(80, 5000), (85, -3000), (90, 700), (95, 12000), (100, 90)],
        [(80, 10), (82, 12), (85, 19), (85, 1e12), (88, 24), (90, 31), (93, 35)],
    ],
    ids=["two_points", "many_minima", "all_far_apart", "absurd_price"],
)
def test_huber_fit_minimizes_loss(spark, pairs):
    _, slope, intercept = fit_huber(points(spark, pairs), "x", "y", 10.0)
    assert (
        np.abs(brute_force.huber_gradient(*zip(*pairs), slope, intercept)).max() < 1e-7
    )


def test_robust_price_trend_minimizes_huber_loss(spark, folder):
    reviews = query_to_pandas(folder, CLEAN_REVIEWS)
    [(n, slope, intercept)] = rows(queries.robust_price_trend(spark, folder))
    assert n == len(reviews)
    if reviews.empty:
        assert slope is intercept is None
    else:
        gradient = brute_force.huber_gradient(
            reviews.points, reviews.price, slope, intercept
        )
        assert np.abs(gradient).max() < 1e-9


def test_iterated_price_fence_matches_numpy(spark, folder):
    prices = query_to_pandas(folder, CLEAN_REVIEWS).price.to_numpy()
    expected = []
    while len(prices) and (not expected or expected[-1][-1]):
        q1, q3 = np.quantile(prices, [0.25, 0.75])
        fence = q3 + 1.5 * (q3 - q1)
        expected.append(
            (len(expected) + 1, len(prices), q1, q3, fence, int(sum(prices > fence)))
        )
        prices = prices[prices <= fence]
    assert_same_rows(queries.iterated_price_fence(spark, folder), expected)


def test_bootstrap_band_approximates_closed_form(spark, data_dir):
    bootstrapped, exact = (
        np.array(sorted(rows(query(spark, data_dir))))
        for query in (queries.bootstrap_trend_band, queries.fit_band)
    )
    np.testing.assert_allclose(bootstrapped[:, :3], exact[:, :3])
    half_width = exact[:, 4:] - exact[:, 2:3]
    assert (np.abs(bootstrapped[:, 3:] - exact[:, 3:]) < half_width / 4).all()


def test_bootstrap_is_independent_of_partitioning(spark):
    tally = points(spark, np.random.default_rng(0).integers(0, 9, (200, 2)).tolist())
    bands = [
        bootstrap_band(input_tally, "x", "y", grid=5, resamples=50, seed=0)
        for input_tally in (tally, Tally(tally.cells.repartition(5)))
    ]
    assert_same_rows(*bands)


def test_medians_are_computed_after_deduplication(spark):
    raw = [
        {"id": "1", "points": "87"},
        {"id": "2", "points": "087.0"},
        {"points": "88"},
    ]
    raw += [{"points": "87.5"}, {"points": "unrated"}]
    clean_df = clean_reviews(table(spark, "raw_reviews", raw)).select(
        "country", "points", "price"
    )
    assert_same_rows(
        clean_df, [(UNKNOWN, score, None) for score in (87.0, 87.5, 87.5, 88.0)]
    )


def test_segment_filters_by_country_and_variety_pattern(spark):
    wines = [
        ("Chile", "Syrah-MALBEC"),
        ("Chile", "CÔT"),
        ("Chile", "Cot"),
        ("chile", "Malbec"),
    ]
    reviews = create_local_table(
        spark, [*wines, (None, "Malbec")], "country string, variety string"
    )
    assert rows(reviews.where(Segment("Chile", "malbec|côt").matches())) == wines[:2]
    assert rows(reviews.where(Segment(UNKNOWN).matches())) == [(None, "Malbec")]


def test_taster_with_all_prices_above_cap_keeps_rank(spark, tmp_path):
    raw = [{"taster_name": "Ana", "price": price} for price in ("80", "90")]
    input_dir = write_tables(
        tmp_path, raw_reviews=[*raw, {"taster_name": "Bo", "price": "5"}]
    )
    expected = [(1, "Ana", 0, *[None] * 5, 0), (2, "Bo", 1, *[5.0] * 5, 0)]
    assert rows(queries.top_taster_price_boxes(spark, input_dir)) == expected


def test_jitter_is_uniform_and_deterministic(spark, data_dir):
    jittered = rows(queries.jitter_points(spark, data_dir))
    segment_filter = (
        "country = 'Argentina' AND variety ILIKE '%malbec%' AND price <= 73"
    )
    sql = f"SELECT title, price FROM ({CLEAN_REVIEWS}) WHERE {segment_filter}"
    assert_same_rows([row[:2] for row in jittered], run_duckdb_query(data_dir, sql))
    _, prices, offsets = zip(*jittered)
    tolerance = 2.5 / np.sqrt(len(offsets))
    assert brute_force.ks_statistic(offsets, np.linspace(-0.1, 0.1, 10_000)) < tolerance
    assert abs(np.corrcoef(prices, offsets)[0, 1]) < tolerance
    raw_df = read_table(spark, data_dir, "raw_reviews")
    assert_same_rows(jitter_points(raw_df.repartition(5)), jittered)


def test_reviews_identical_after_imputation_get_distinct_jitter(spark):
    wine = {"country": "Argentina", "variety": "MALBEC"}
    raw = [{**wine, "price": price} for price in ("20", "20.0", None, "-5", "74")]
    jittered = rows(jitter_points(table(spark, "raw_reviews", raw)))
    assert sorted(row[:2] for row in jittered) == [
        (UNKNOWN, price) for price in (-5.0, 20.0, 20.0)
    ]
    assert len({offset for _, _, offset in jittered if abs(offset) <= 0.1}) == 3


def test_scatter_sample_is_stratified_and_deterministic(spark, folder):
    eligible = query_to_pandas(
        folder, "SELECT * FROM reviews WHERE points IS NOT NULL AND price <= 73"
    )
    sample_df = queries.scatter_sample(spark, folder)
    sample_pdf = sample_df.toArrow().to_pandas()
    assert sample_pdf.review_id.is_unique and set(sample_pdf.points) == set(
        eligible.points
    )
    for score, stratum in eligible.groupby("points"):
        sample = sample_pdf[sample_pdf.points == score]
        assert (
            len(sample) == min(100, len(stratum))
            and sample.review_id.isin(stratum.review_id).all()
        )
        assert set(zip(sample.stratum_size, sample.weight)) == {
            (len(stratum), len(stratum) / len(sample))
        }
        for column in ("price", "review_id"):
            assert brute_force.ks_statistic(sample[column], stratum[column]) < 0.3
    reviews = read_table(spark, folder, "reviews")
    assert_same_rows(scatter_sample(reviews.repartition(5)), sample_df)


def test_output_is_imputed_with_approximate_medians(spark, folder, tmp_path):
    deduplicated = query_to_pandas(
        folder, f"WITH {CLEAN_REVIEWS_CTE} SELECT * FROM different"
    )
    target = VersionedTable(spark, str(tmp_path))
    summary = rows(
        fill_with_approximate_medians(read_table(spark, folder, "raw_reviews"), target)
    )
    output_pdf = target.read().toArrow().to_pandas()
    assert [row[0] for row in summary] == ["points", "price"]
    for column, non_null_count, null_count, median in summary:
        values = deduplicated[column].dropna()
        assert (non_null_count, null_count) == (
            len(values),
            len(deduplicated) - len(values),
        )
        if non_null_count:
            assert (
                max(sum(values < median), sum(values > median))
                <= 0.501 * non_null_count + 1
            )
        else:
            assert median is None
        assert sorted(output_pdf[column]) == sorted([*values, *[median] * null_count])


def test_approximate_fences_use_quartiles_within_rank_error(spark, folder):
    sql = "SELECT variety_id, list(price::DOUBLE) FROM reviews WHERE price NOTNULL GROUP BY 1"
    prices_by_variety = dict(rows(run_duckdb_query(folder, sql)))
    for variety, n, *quartiles, fence in rows(
        queries.approx_price_fences(spark, folder)
    ):
        prices = np.array(prices_by_variety.pop(variety))
        assert n == len(prices) and fence == quartiles[2] + 1.5 * (
            quartiles[2] - quartiles[0]
        )
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert sum(prices < estimate) <= (p + 0.005) * n + 1
            assert sum(prices > estimate) <= (1 - p + 0.005) * n + 1
    assert not prices_by_variety


def test_approximate_distinct_counts_are_within_tolerance(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in rows(run_duckdb_query(folder, EXACT_DISTINCT_BY_COUNTRY))
    }
    for is_total, country, n_reviews, *estimates in rows(
        approx_distinct_by_country(spark, folder)
    ):
        exact_n_reviews, *exact_counts = exact.pop((is_total, country))
        assert n_reviews == exact_n_reviews
        assert all(
            abs(e - n) <= max(2, 0.05 * n) for e, n in zip(estimates, exact_counts)
        )
    assert not exact


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    samples = np.random.default_rng(0).zipf(1.1, 100_000)
    wineries = [{1: None, 2: ""}.get(value, f"w{value}") for value in samples]
    input_dir = write_tables(
        tmp_path, raw_reviews=[{"winery": winery} for winery in wineries]
    )
    counts = Counter(filter(None, wineries))
    estimates = {
        value: n for _, value, n in rows(approx_frequent_values(spark, input_dir))
    }
    assert len(counts) > 30_000
    assert {value for value, n in counts.items() if n >= 200} <= set(estimates)
    assert all(
        counts[v] >= 100 and abs(counts[v] - n) <= 100 for v, n in estimates.items()
    )
