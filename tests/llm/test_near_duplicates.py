import random

import pyarrow as pa
import pytest

from corkwise.llm import odd_sketches
from corkwise.llm.components import connected_components
from corkwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from corkwise.llm.odd_sketches import SimilarityConfig
from corkwise.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, rows


def apply_random_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_components_match_brute_force(spark, at_any_size):
    tokens = [f"w{i}" for i in range(400)]
    texts = [
        # Variants of one text around the similarity threshold; the first matches no other.
        *[
            apply_random_edits(prose("family", 150), 9 if i == 0 else 1 + i % 4, i)
            for i in range(40)
        ],
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *[
            " ".join(tokens[8 * i : 8 * i + 100])
            for i in random.Random(0).sample(range(20), 20)
        ],
        # Pairs with a Jaccard similarity of exactly 80% and just below.
        *[
            " ".join(f"{prefix}{i}" for i in range(n))
            for prefix, n in [("a", 103), ("a", 83), ("b", 103), ("b", 82)]
        ],
        *["Short one", "short\tONE ", "short one two", *[prose("copy")] * 30],
        *[prose(i) for i in range(20)],
    ]
    texts = [*enumerate(texts), *make_edge_case_rows()]
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(result, brute_force.near_duplicate_groups(texts, 4))


@pytest.mark.parametrize("similarity, spread", [(0.8, 0.04), (0.95, 0.02)])
def test_sketches_estimate_high_similarities_precisely(similarity, spread):
    texts = [
        " ".join(f"{k}-{i}" for i in range(n))
        for k in range(300)
        for n in (200, round(200 * similarity))
    ]
    signatures = odd_sketches.min_hashes(odd_sketches.shingle_sets(pa.array(texts), 1))
    sketches = odd_sketches.fold(signatures)
    bands = odd_sketches.band_keys(signatures, SimilarityConfig().band_rows)
    distances = odd_sketches.hamming_distances(sketches[::2], sketches[1::2])
    errors = odd_sketches.estimated_similarity(distances) - similarity
    assert abs(errors.mean()) < 0.01 and errors.std() < spread
    assert distances.max() <= SimilarityConfig().max_distance
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_chain_and_star_components_are_labelled_with_min_node_id(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (300, 300),
    ]
    labels = connected_components(create_local_table(spark, edges, "a long, b long"))
    expected = brute_force.component_labels(range(301), edges)
    assert dict(rows(labels.attach(spark.range(301), "id", "label"))) == expected


def test_duplicate_ids_do_not_cause_join_fanout(spark):
    texts = [
        (i, apply_random_edits(prose("family", 150), 9 if i == 0 else 1, i))
        for i in range(3)
    ]
    result = find_near_duplicates(
        documents(spark, 2000 * texts), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(result, 2000 * brute_force.near_duplicate_groups(texts, 4))


def test_keeps_one_row_per_duplicated_document(spark, at_any_size):
    expected = [
        (1, prose(1)),
        (2, prose(2)),
        (2, prose(3)),
        (None, prose(4)),
        (5, None),
        (6, "six"),
    ]
    texts = [*expected, *3 * expected[:-1], (7, prose(1)), (7, prose(1))]
    docs = documents(spark, texts, source=pa.array(range(len(texts))))
    assert_same_rows(
        drop_near_duplicates(docs).drop("source"), documents(spark, expected)
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
