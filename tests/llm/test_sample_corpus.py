"""Check the built-in queries on the sample tables against brute-force results or held-out labels."""

import re
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from corkwise.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import lower
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def texts(data_dir):
    return rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="module")
def quality(data_dir):
    return dict(
        rows(pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"]))
    )


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in scores
    )
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_quality_rules(spark, data_dir, texts, quality):
    verdicts = rows(queries.quality_rule_verdicts(spark, data_dir))
    expected = [brute_force.text_counts(*text)[:7] for text in texts]
    assert_same_rows([row[:7] for row in verdicts], expected)
    rejected_labels = [
        quality.get(row[0]) for row in verdicts if not row[6] and not row[7]
    ]
    assert rejected_labels.count(0) > 10 * rejected_labels.count(1)


def test_near_duplicate_groups(spark, data_dir, texts):
    actual_df = queries.near_duplicate_groups(spark, data_dir)
    assert_same_rows(actual_df, brute_force.near_duplicate_groups(texts, 4))


@pytest.mark.parametrize(
    "query, spans_of, kinds",
    [
        (
            queries.personal_data_spans,
            brute_force.personal_data,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, brute_force.secrets, ["assign", "access", "hex"]),
    ],
    ids=["personal_data", "secrets"],
)
def test_span_reports(spark, data_dir, texts, query, spans_of, kinds):
    def make_expected_row(doc_id, text):
        spans = spans_of(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        return (
            doc_id,
            *counts,
            digest(f"{kind}:{start}:{end}" for kind, start, end in spans),
        )

    assert_same_rows(
        query(spark, data_dir).drop("spans"),
        [make_expected_row(*text) for text in texts],
    )


def test_benchmark_contamination(spark, data_dir, texts):
    def extract_ngrams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [tuple(words[i : i + 10]) for i in range(len(words) - 9)]

    item_ids_by_ngram = {}
    for item_id, text in rows(pq.read_table(f"{data_dir}/benchmark.parquet")):
        for ngram in extract_ngrams(text)[1]:
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item_id))

    def make_expected_row(doc_id, text):
        n_words, ngrams = extract_ngrams(text)
        matched_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in item_ids_by_ngram
            for j in range(10)
        }
        items = sorted(
            {item for ngram in ngrams for item in item_ids_by_ngram.get(ngram, ())}
        )
        return (
            doc_id,
            n_words,
            len(matched_positions),
            len(items),
            digest(items),
            bool(matched_positions),
        )

    actual_df = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(actual_df, [make_expected_row(*text) for text in texts])


def test_sequence_packing_is_contiguous_and_near_optimal(spark, data_dir):
    packed_df = queries.packed_sequences(spark, data_dir).select(
        "sequence_id", "offset", "length"
    )
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(rows(packed_df)):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_pairwise_quality_scores_on_held_out_labels(spark, data_dir, quality):
    scored_rows = (
        queries.pairwise_quality_scores(spark, data_dir).where("held_out").collect()
    )
    is_correct = [
        row.predicted == quality[row.doc_id]
        for row in scored_rows
        if row.doc_id in quality
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_repeated_passage_removal(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force.remove_repeated_spans(
            texts, 400
        )
    ]
    assert_same_rows(queries.repeated_passage_removal(spark, data_dir), expected)
