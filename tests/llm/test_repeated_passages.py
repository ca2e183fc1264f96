import os
import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from corkwise.llm.repeated_passages import remove_repeats
from corkwise.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=200).map(str.encode),
    st.integers(1, 30),
)
@example(bytes(random.Random(0).choices(range(3), k=4000)) * 2 + bytes(500), 400)
def test_suffix_array_and_lcp_match_brute_force(data, limit):
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(data), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([data[a : a + limit], data[b : b + limit]]))
        for a, b in adjacent_pairs
    ]
    assert permuted_lcp(data, suffixes, limit)[suffixes].tolist() == expected_lcp


def make_edge_case_corpus(min_length):
    def make_ascii_text(seed, length):
        return prose(seed, length).replace("é", "e")[:length]

    texts = [
        # Passages at the minimum length and one byte below it, with different surrounding text.
        *[
            f"{prose(c, 90)}{c}{make_ascii_text(n, n)}{c}"
            for n in (min_length, min_length - 1)
            for c in (chr(33 + n % 2), chr(40 + n % 2))
        ],
        # Passages shared by many documents: one above the minimum length and one just below it.
        *[
            f"{prose(i, 70)}{make_ascii_text('hot', min_length + 30)}{prose(-i - 0.5, 70)}"
            for i in range(30)
        ],
        *[
            f"{prose(i, 70)}{make_ascii_text('short', min_length - 9)}{prose(-i - 0.5, 70)}"
            for i in range(30, 60)
        ],
        # A passage split across a document boundary, followed by the full passage.
        *[
            make_ascii_text("cut", min_length)[: min_length // 2],
            make_ascii_text("cut", min_length)[min_length // 2 :],
            make_ascii_text("cut", min_length),
        ],
        *[
            "a" * min_length,
            "b" * (min_length + 1),
            "é" * min_length,
            prose("twice") + prose("between") + prose("twice"),
        ],
        *[prose("copy")] * 20,
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(50_000),
        (0, prose("long", 50_000)[250_000:270_000]),
    ]


def test_removal_matches_brute_force(spark, at_any_size):
    texts = make_edge_case_corpus(400)
    actual_df = remove_repeats(documents(spark, texts), shard_bytes=50_000)
    assert_same_rows(actual_df, list(brute_force.remove_repeated_spans(texts, 400)))


@pytest.mark.parametrize("size", [8, 50])
def test_removal_with_custom_min_length(spark, size):
    texts = make_edge_case_corpus(size)[:90]
    assert_same_rows(
        remove_repeats(documents(spark, texts), size),
        list(brute_force.remove_repeated_spans(texts, size)),
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
