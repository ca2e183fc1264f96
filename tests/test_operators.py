"""Brute-force comparisons and skew tests for the join, numbering, ranking and graph operators."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from corkwise.operators import joins
from corkwise.operators.joins import Lookup, equi_join, filter_by_keys, lookup_join
from corkwise.operators.keys import with_surrogate_key
from corkwise.operators.linking import (
    connected_components,
    one_edit_links,
    with_wildcards,
)
from corkwise.operators.numbering import with_row_number, with_running_total
from corkwise.operators.ranking import top_k_per_group, with_rank
from corkwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from corkwise.sources.tables import create_local_table
from tests.brute_force import clusters, one_edit_apart
from tests.support import assert_same_rows, rows, settings


def get_largest_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in rows(df.select(F.spark_partition_id(), *df.columns))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark, as_if_huge):
    """Yield 30,000 rows in 32 partitions, with key 0 in one third and a null key in another."""
    with settings(spark, {MAX_GROUP_ROWS: "300", "spark.sql.shuffle.partitions": "32"}):
        key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        yield spark.range(30_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_equi_join(spark, at_any_size, how, nulls_match):
    facts_df = create_local_table(
        spark, enumerate([1] * 20 + [None] * 20 + [2, 3]), "id int, key int"
    )
    lookup_df = create_local_table(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string"
    )
    expected_df = equi_join(facts_df, lookup_df, ["key"], how, nulls_match)
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how, nulls_match), expected_df
    )


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_filter_by_keys_matches_semi_join(spark, count):
    facts_df = spark.range(-10, 9000).selectExpr("nullif(id, 4) AS key")
    keys_df = spark.range(count).selectExpr("nullif(2 * id - 2, 2) AS key")
    assert_same_rows(
        filter_by_keys(facts_df, keys_df, "key"),
        facts_df.join(keys_df, "key", "left_semi"),
    )


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    lookup_df = spark.range(2).selectExpr("id", "repeat('x', 1000) AS name")
    with settings(spark, {MAX_BROADCAST_BYTES: "1500"}):
        assert Lookup(lookup_df.where("id = 0"), ["id"]).is_small
        assert not Lookup(lookup_df, ["id"]).is_small


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id AS value")
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert (
        get_largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.12
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_wide_rows_with_hot_keys_are_not_shuffled(spark, monkeypatch, nulls_match):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    facts_df = spark.range(4000).selectExpr("id", key_expr)
    lookup_df = spark.range(3000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS value"
    )
    shuffled_row_counts = []
    original_salted = joins.salted

    def spy_salted(df, *args):
        shuffled_row_counts.append(df.count())
        return original_salted(df, *args)

    monkeypatch.setattr(joins, "salted", spy_salted)
    with settings(spark, {MAX_BROADCAST_BYTES: "2000"}):
        joined_df = Lookup(lookup_df, ["key"], nulls_match).join_wide(facts_df)
    assert_same_rows(
        joined_df, equi_join(facts_df, lookup_df, ["key"], "left", nulls_match)
    )
    assert shuffled_row_counts == [1000]


def test_row_numbering_distributes_duplicate_rows_across_partitions(skewed):
    numbered_df = with_row_number(skewed.select("key"), "number", ["key"], after=10)
    keys = [key for key, _ in sorted(rows(numbered_df), key=lambda row: row[1])]
    assert keys == [None] * 10_000 + [0] * 10_000 + list(range(1, 30_000, 3))
    assert sorted(row_number for _, row_number in rows(numbered_df)) == list(
        range(11, 30_011)
    )
    with settings(skewed.sparkSession, {MAX_BROADCAST_BYTES: "100000"}):
        assert (
            get_largest_partition_fraction(
                with_row_number(skewed.select("key"), "number", ["key"])
            )
            < 0.12
        )


def test_running_total_distributes_large_group_across_partitions(skewed):
    totals_df = with_running_total(skewed, "id", ["id"], ["key"])
    ids = range(2, 30_000, 3)
    expected = [
        (i, None, running_total, sum(ids))
        for i, running_total in zip(ids, accumulate(ids))
    ]
    assert_same_rows(totals_df.where("key IS NULL"), expected)
    assert get_largest_partition_fraction(totals_df) < 0.2


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    values_df = spark.range(5000).selectExpr("nullif(id % 4000, 7) AS value")
    keyed_rows = rows(with_surrogate_key(values_df, "key", after=100))
    assert len({key for _, key in keyed_rows if key > 100}) == 5000
    assert_same_rows(
        with_surrogate_key(values_df.repartition(5), "key", after=100), keyed_rows
    )


def test_rank_and_top_k_match_brute_force(spark, at_any_size):
    rng = random.Random(0)
    scores = [
        (i, rng.choice("aaab"), rng.choice([1, 2, 2, 5, None])) for i in range(60)
    ]
    scores_df = create_local_table(spark, scores, "id int, team string, score int")
    expected_ranks, expected_top_k = [], []
    for team in "ab":
        group = sorted((-score, i) for i, t, score in scores if t == team and score)
        expected_ranks += [
            (i, 1 + sum(o < s for o, _ in group), len(group), -group[0][0])
            for s, i in group
        ]
        expected_top_k += [
            (i, position) for position, (_, i) in enumerate(group[:3], start=1)
        ]
    ranked_df = with_rank(scores_df, "score", ["team"])
    assert_same_rows(
        ranked_df.select("id", "rank", "group_size", "best_score"), expected_ranks
    )
    top_k_df = top_k_per_group(scores_df, 3, [F.desc("score"), "id"], ["team"])
    assert_same_rows(top_k_df.select("id", "place"), expected_top_k)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(2000)] + [(3000, i) for i in range(3001, 3500)]
    edges += [tuple(rng.sample(range(4000, 4400), 2)) for _ in range(200)] * 2
    component_rows = rows(
        connected_components(create_local_table(spark, edges, "a long, b long"))
    )
    nodes_by_component = {}
    for node, component in component_rows:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == clusters(edges)


def test_one_edit_links_and_wildcards_cover_all_pairs_at_edit_distance_one(spark):
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("ab🍷", repeat=size)
    ]
    words = random.Random(0).sample(words, 120)
    expected_pairs = {
        (a, b) for a, b in combinations(sorted(words), 2) if one_edit_apart(a, b)
    }
    names_df = create_local_table(spark, enumerate(words), "key long, name string")

    edges = [
        (words[a], words[b]) for a, b in rows(one_edit_links(names_df, "key", "name"))
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= expected_pairs
    assert clusters(edges) == clusters(expected_pairs)

    patterns = {word: set() for word in words}
    for word, *pattern in rows(with_wildcards(names_df, "name", ["name"])):
        patterns[word].add(tuple(pattern))
    assert {
        (a, b) for a, b in combinations(sorted(words), 2) if patterns[a] & patterns[b]
    } == expected_pairs
