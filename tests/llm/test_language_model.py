import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corkwise.llm import elias_fano, language_model, ngram_routing
from corkwise.llm.ngram_trie import CODE_TO_PROBABILITY, RARE_WORD_FLAG, quantise
from tests.llm.corpora import documents, lower, make_edge_case_rows, prose, words
from tests.support import assert_same_rows, rows

NUMBERS = st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**62)


def compute_reference_scores(train_texts, texts, order, discount=0.9, strength=10.0):
    """Score texts directly from the model definition, with the same quantisation as the trie."""

    def extract_ngrams(text):
        tokens = [None, *words(lower(text)), None]
        return [
            tuple(tokens[max(0, i - order + 1) : i + 1]) for i in range(1, len(tokens))
        ]

    def apply_quantisation(value):
        return CODE_TO_PROBABILITY[quantise(np.array(value))]

    counts = Counter(
        ngram[i:]
        for _, text in train_texts
        for ngram in extract_ngrams(text)
        for i in range(len(ngram))
    )
    context_counts = Counter()
    successor_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
        successor_counts[ngram[:-1]] += 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                context_counts[()] + 0.5 * (successor_counts[()] + 1)
            )
        denominator = context_counts[ngram[:-1]] + strength
        discounted_prob = (
            apply_quantisation((counts[ngram] - discount) / denominator)
            if counts[ngram]
            else 0
        )
        return discounted_prob + apply_quantisation(
            (strength + discount * successor_counts[ngram[:-1]]) / denominator
        ) * probability(ngram[1:])

    return [
        (
            doc_id,
            len(extract_ngrams(text)),
            sum(counts[ngram[-1:]] > 0 for ngram in extract_ngrams(text)),
            context_counts[()],
            sum(math.log10(probability(ngram[-1:])) for ngram in extract_ngrams(text)),
            sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text)),
        )
        for doc_id, text in texts
    ]


@settings(deadline=None)
@given(st.lists(NUMBERS), st.lists(NUMBERS))
def test_elias_fano_round_trip_and_successor_lookup(values, extra_queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        values + extra_queries, np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    positions, is_equal = encoded.successor(queries)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert positions.tolist() == values.searchsorted(queries).tolist()
    assert is_equal.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 1000 * 10_000, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 2.1 + math.log2(1000)


@settings(deadline=None)
@given(
    st.lists(
        st.sets(
            st.tuples(
                *[st.sampled_from([1, 2, 900, RARE_WORD_FLAG + 5, 2**63 - 1])] * 3
            )
        ),
        min_size=1,
    )
)
def test_payloads_round_trip(ngram_sets):
    arrays = [
        np.array(sorted(ngrams), np.int64).reshape(-1, 3) for ngrams in ngram_sets
    ]
    payloads = [ngram_routing.encode_payload(array.T) for array in arrays]
    assert np.array_equal(
        ngram_routing.decode_payloads(payloads, 3)[0], np.concatenate(arrays).T
    )


def test_quantisation_error_is_bounded():
    exact = np.geomspace(1e-12, 1, 5000)
    assert np.abs(np.log10(CODE_TO_PROBABILITY[quantise(exact)] / exact)).max() < 0.06


@pytest.mark.parametrize(
    "order, shard_tokens", [(3, 10**6), (3, 3000), (3, 1000), (5, 8000), (1, 8000)]
)
def test_scores_match_reference_regardless_of_sharding(spark, order, shard_tokens):
    # One phrase makes up a third of each regular text, which forces hot contexts to be split.
    train_texts = [
        (i, prose(i) + " of the same" * 20) for i in range(60)
    ] + make_edge_case_rows(5000)
    texts = train_texts + [
        (100 + i, prose(100 + i) + " of the unseen") for i in range(20)
    ]
    model = language_model.train(
        documents(spark, train_texts), order, shard_tokens=shard_tokens
    )
    assert (len(model.layout.busy) > 0) == (order > 1 and shard_tokens < 10**6)
    scores = language_model.score(documents(spark, texts), model)
    assert_same_rows(scores, compute_reference_scores(train_texts, texts, order))


def test_model_learns_word_order(spark):
    sentences = [
        "the cat sat on the mat",
        "a dog ran to the park",
        "the bird sang in a tree",
    ]
    train_texts = [
        (i, f"{sentences[i % 3]} {sentences[i // 3 % 3]}") for i in range(90)
    ]
    held_out = [
        (1, " ".join(sentences)),
        (2, " ".join(sorted(" ".join(sentences).split()))),
    ]
    model = language_model.train(documents(spark, train_texts))
    fluent, reordered = sorted(
        language_model.score(documents(spark, held_out), model).collect()
    )
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert fluent.score > fluent.base_score > reordered.score


def test_empty_tables(spark):
    model = language_model.train(documents(spark, []))
    assert rows(language_model.score(documents(spark, []), model)) == []
    assert rows(language_model.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 0)
    ]
