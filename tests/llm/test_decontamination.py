import re
import time

from corkwise.llm import decontamination
from corkwise.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from corkwise.operators.joins import Lookup
from corkwise.session import MAX_BROADCAST_BYTES
from corkwise.sources.tables import create_local_table
from tests.llm.corpora import documents, lower, make_edge_case_rows, prose
from tests.support import assert_same_rows, get_executed_plans, settings

PASSAGE = " ".join(f"Item{i}" for i in range(14))
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (10, PASSAGE.lower() + " and more"),
    (10, "two words"),
    (3, "école"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def compute_expected_contamination(doc_id, text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens = tokenize(item_text)
        n = min(10, len(item_tokens))
        ngrams = [
            item_tokens[i : i + n]
            for i in range(len(item_tokens) - n + 1)
            if item_tokens
        ]
        for start in range(len(tokens)):
            if tokens[start : start + n] in ngrams:
                matched_positions |= set(range(start, start + n))
                matched_item_ids |= {str(item_id)} - {"None"}
    return (
        doc_id,
        len(tokens),
        sorted(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


def test_contamination_matches_brute_force(spark, at_any_size):
    texts = [
        *[
            (n, f"{prose(n, n)} {PASSAGE.replace(' ', ', ')}")
            for n in (0, 3, 500, 505, 512, 1020)
        ],
        (1, " ".join(PASSAGE.split()[:9])),
        (1, "TWO-words of a nameless item"),
        *[(None, "two words")] * 2,
        *make_edge_case_rows(),
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(
        result.drop("document"), [compute_expected_contamination(*row) for row in texts]
    )


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    chars = [*map(chr, range(0x101)), "\u2003", "語", "🍷"]
    texts = [(i, f"{char}Two{char}words{char}") for i, char in enumerate(chars)]
    texts += [(0, None), (0, ""), *[(None, "two words")] * 2]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(
        result.drop("document"), [compute_expected_contamination(*row) for row in texts]
    )


def test_word_regex_has_no_character_ranges(spark):
    docs = documents(spark, [(1, PASSAGE)]).repartition(2)
    start_time = time.time()
    find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS)).collect()
    plans = "\n".join(get_executed_plans(spark, start_time))
    char_classes = re.findall(r"\[\^(\S+?)\]\+", plans)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_benchmark_too_large_to_broadcast_shuffles_only_candidate_matches(
    spark, monkeypatch
):
    shuffled_row_counts = []

    class CountingLookup(Lookup):
        def join(self, df, how="left"):
            shuffled_row_counts.append(0 if self.is_small else df.count())
            return super().join(df, how)

    monkeypatch.setattr(decontamination, "Lookup", CountingLookup)
    unmatched_items = [
        (100 + i, " ".join(f"q{i}w{j}" for j in range(29))) for i in range(100)
    ]
    texts = [(1, prose(1, 5000)), (2, f"{prose(2, 5000)} {PASSAGE}")]
    with settings(spark, {MAX_BROADCAST_BYTES: "20000"}):
        result = find_contamination(
            documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS + unmatched_items)
        )
        assert_same_rows(
            result.drop("document"),
            [compute_expected_contamination(*row) for row in texts],
        )
    # The texts contain about 30,000 n-grams across the three sizes; five match the passage.
    assert 5 <= sum(shuffled_row_counts) < 50


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [(1, "Nothing here."), (2, None)]
    docs = documents(
        spark, [*clean_rows, (3, f"(Ünï) {PASSAGE}! Between two words, After.")]
    )
    result = find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert_same_rows(
        remove_contaminated_documents(result), documents(spark, clean_rows)
    )
    assert_same_rows(
        remove_contaminated_spans(result),
        documents(spark, [*clean_rows, (3, "(Ünï) Between After.")]),
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    result = find_contamination(documents(spark, [(1, PASSAGE)]), benchmark(spark, []))
    assert_same_rows(result.drop("document"), [(1, 14, [], [], False)])
