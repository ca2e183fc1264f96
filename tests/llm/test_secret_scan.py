"""Tests for secret scanning. All credentials in this module are synthetic."""

import random
import re
import string

import pytest

from corkwise.llm import secret_scan
from corkwise.llm.automata import infer_automaton
from corkwise.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, rows

ALPHANUMERIC = string.ascii_letters + string.digits


def make_fake_secret(seed, prefix, alphabet, length):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def make_long_word(seed):
    return re.sub("[^a-z]", "", prose(seed, 8))


def spans(df, column):
    return [
        (doc_id, [tuple(span.values()) for span in doc_spans])
        for doc_id, doc_spans in rows(df.select("doc_id", column))
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            i,
            f"{make_long_word(i)} secret: {make_fake_secret(i, 'acme-', 'QRSTUV0123', 20)}",
        )
        for i in range(300)
    ]
    docs_df = documents(spark, texts)
    nulls_df = create_local_table(
        spark, [(None, "x"), ("x", None)], "family string, value string"
    )
    labelled_df = secret_scan.example_credentials(spark).union(
        secret_scan.assigned_credentials(docs_df)
    )
    return secret_scan.train(labelled_df.union(nulls_df), docs_df)


def test_state_merging_infers_small_automaton_that_generalises():
    automaton = infer_automaton(
        make_fake_secret(i, "key_", string.hexdigits[:16], 24) for i in range(500)
    )
    held_out_key = make_fake_secret("fresh", "key_", string.hexdigits[:16], 24)
    assert len(automaton.moves) <= 8
    assert automaton.log2_likelihood(held_out_key) == pytest.approx(-4 * 24, abs=10)
    assert (
        automaton.log2_likelihood(held_out_key[::-1])
        < automaton.log2_likelihood(held_out_key) - 50
    )


def test_rule_based_spans_match_brute_force(spark, model):
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "to\u212aen",
        *"=: '\"é😀",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "x/y+z",
    ]
    rng = random.Random(0)
    texts = [(i, "".join(rng.choices(fragments, k=300))) for i in range(200)]
    texts += [*make_edge_case_rows(), (300, "f" * 200_000), (301, "Z" * 200_000)]
    secrets_df = secret_scan.find_secrets(documents(spark, texts), model)
    assert_same_rows(
        spans(secrets_df, "certain_spans"),
        [(i, brute_force.secrets(text)) for i, text in texts],
    )
    assert secrets_df.where("size(array_except(certain_spans, spans)) > 0").isEmpty()


def test_detects_held_out_credentials_and_ignores_ordinary_tokens(spark, model):
    token_factories = {
        "github_token": lambda i: make_fake_secret(i, "ghp_", ALPHANUMERIC, 36),
        "stripe_key": lambda i: make_fake_secret(i, "sk_live_", ALPHANUMERIC, 24),
        "google_key": lambda i: make_fake_secret(i, "AIza", ALPHANUMERIC + "_-", 35),
        "like_assigned": lambda i: make_fake_secret(i, "acme-", "QRSTUV0123", 20),
        None: lambda i: [
            make_long_word(i),
            make_fake_secret(i, "", ALPHANUMERIC, 30),
            "some/long-path/name_here",
        ][i % 3],
    }
    cases = [
        (family, factory(1000 + i))
        for family, factory in token_factories.items()
        for i in range(50)
    ]
    docs_df = documents(
        spark, [(i, f"see {token} there") for i, (_, token) in enumerate(cases)]
    )
    actual = dict(spans(secret_scan.find_secrets(docs_df, model), "spans"))
    expected = [
        [(family, 4, 4 + len(token))] if family else [] for family, token in cases
    ]
    assert sum(
        actual[i] == expected_spans for i, expected_spans in enumerate(expected)
    ) >= 0.98 * len(cases)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    empty_model = secret_scan.train(
        secret_scan.assigned_credentials(empty_df), empty_df
    )
    assert secret_scan.find_secrets(empty_df, empty_model).isEmpty()
    secrets_df = secret_scan.find_secrets(
        documents(spark, [(1, "a" * 16 + " " + "Z" * 20)]), empty_model
    )
    assert spans(secrets_df, "spans") == [(1, [("hex", 0, 16)])]
