"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from corkwise.llm import pii
from corkwise.llm.boosting import BoostedTrees, FeatureCounts
from corkwise.llm.pii_examples import annotated_examples
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, get_plan_text, rows


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(annotated_examples(spark))


def redact_texts(spark, model, texts):
    detections = pii.find_personal_data(documents(spark, list(enumerate(texts))), model)
    return [
        text
        for _, text in sorted(rows(pii.redact(detections).select("doc_id", "text")))
    ]


def test_rule_based_spans_match_brute_force(spark, model):
    fragments = [
        "a@b.c",
        "_x@y.z",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 555-0100",
    ]
    fragments += [*" .-+@(é😀\n", "12", "mail"]
    rng = random.Random(0)
    texts = [
        (i, "".join(rng.choices(fragments, k=30))) for i in range(300)
    ] + make_edge_case_rows()
    texts.append((500, "é a@b.cd " * 700))
    detections = pii.find_personal_data(documents(spark, texts), model)
    actual = []
    for doc_id, rule_spans, spans in rows(detections.drop("document")):
        assert [span for span in spans if span in rule_spans] == rule_spans
        actual.append(
            (
                doc_id,
                [(span["kind"], span["start"], span["end"]) for span in rule_spans],
            )
        )
    assert_same_rows(
        actual, [(doc_id, brute_force.personal_data(text)) for doc_id, text in texts]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_plan_text(detections))


def test_model_uses_format_and_context(spark, model):
    expected = {
        "Please call 2125550147 after lunch": "Please call [PHONE] after lunch",
        "Your order 2125550147 has shipped": None,
        "ring (212) 555-0147 or not": "ring [PHONE] or not",
        "her SSN is 123-45-6789.": "her SSN is [NATIONAL_ID].",
        "né 😀 jo.doe [at] example [dot] org!": "né 😀 [SPELT_EMAIL]!",
        "He was born on 12/03/1984 in town": "He was born on [BIRTH_DATE] in town",
        "The law passed on 12/03/1984 at 10:30:15, valid 1990-2005": None,
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "host 2001:db8::8a2e:370 is up": "host [IPV6] is up",
        "+1 (555) 555-0100 and a@b.cd,10.0.0.1": "[PHONE] and [EMAIL],[IP]",
        "from 10.0.0.1@example.com on": "from [EMAIL] on",
        "Licensed under CC BY-NC 4.0.": None,
    }
    assert redact_texts(spark, model, expected) == [
        redacted or original for original, redacted in expected.items()
    ]


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark, model):
    texts = [
        "7" * 100_000,
        "1 " * 50_000,
        "a" * 200_000 + "@",
        "x@" + "a." * 50_000 + "b",
    ]
    assert redact_texts(spark, model, texts) == [*texts[:3], "[EMAIL]"]


def test_redaction_changes_only_text_and_length_columns(spark, model):
    docs = documents(spark, [*make_edge_case_rows(), (1, "to someone@example.org")])
    result = pii.redact(pii.find_personal_data(docs, model))
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result, documents(spark, [*make_edge_case_rows(), (1, "to [EMAIL]")])
    )
    assert pii.redact(pii.find_personal_data(documents(spark, []), model)).isEmpty()


def test_held_out_accuracy(spark, model):
    detections = pii.find_personal_data(
        annotated_examples(spark, 8000).where("doc_id >= 6000"), model
    )
    assert (
        detections.selectExpr(
            "avg(int((size(spans) > 0) = isnotnull(document.spans)))"
        ).first()[0]
        > 0.95
    )


def test_boosted_trees_learn_feature_interaction_and_sql_predictions_match(spark):
    features = np.array([[bool(i >> bit & 1) for bit in range(3)] for i in range(8)])
    labels = np.where(features[:, 0], features[:, 1], features[:, 2])
    feature_counts = FeatureCounts(features, 90 * labels + 5, 90 * ~labels + 5)
    trees = BoostedTrees.fit(feature_counts).calibrated(feature_counts)
    sql_predictions = spark.range(8).selectExpr(
        trees.sql(lambda bit: f"bit_get(id, {bit}) = 1")
    )
    assert [p for (p,) in rows(sql_predictions)] == pytest.approx(
        trees.probabilities(features)
    )
    assert trees.probabilities(features) == pytest.approx(0.05 + 0.9 * labels, abs=0.02)
