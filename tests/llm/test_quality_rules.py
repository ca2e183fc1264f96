import math
import re

import pytest
from pyspark.sql import functions as F

from corkwise.llm import quality_rules
from corkwise.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, get_plan_text, rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def labels(spark, pairs):
    return create_local_table(spark, pairs, "doc_id long, quality int")


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    phrase = " ".join(f"w{i}" for i in range(15))
    texts = make_edge_case_rows() + [
        (1, f"{phrase} {prose(1, 70)} {phrase}"),
        (2, f"{phrase} {prose(2, 69)} {phrase}"),
        (3, "a #b\n \n \na #b\na #b\r\n\n<c>|"),
        *[(10 + n, "x " * n) for n in (7, 8, 9)],
        *[(20 + n, prose(n, n)) for n in (19, 20)],
    ]
    docs_df = documents(spark, texts)
    verdicts_df = quality_rules.apply_rules(
        docs_df, quality_rules.calibrate(docs_df, labels(spark, []))
    )
    assert_same_rows(
        verdicts_df.select(*COUNT_COLUMNS, "base_failed", "kept"),
        [brute_force.text_counts(*t) for t in texts],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_plan_text(verdicts_df)
    )


@pytest.mark.parametrize("rate, level", [(0.05, 0.0125), (0.3, 0.5)])
def test_max_allowed_rejections_matches_exact_binomial_tail(spark, rate, level):
    def compute_expected_limit(n):
        pmf = [math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)]
        return sum(sum(pmf[: k + 1]) <= level for k in range(n + 1)) - 1

    actual_df = spark.range(0, 400, 7).select(
        "id", quality_rules.max_allowed_rejections(F.col("id"), rate, level)
    )
    assert_same_rows(
        actual_df, [(n, compute_expected_limit(n)) for n in range(0, 400, 7)]
    )


def test_cutoffs_reject_low_quality_and_bound_false_rejections_per_stratum(
    spark, at_any_size
):
    def make_text(i, lang):
        # The classes overlap in the "code" stratum: good texts have up to 60 symbols, bad ones at least 40.
        n_symbols = (i * 7 % 61 if lang == "code" else 0) + (40 if i % 2 else 0)
        return prose(i, 30) + " " + "#" * n_symbols

    langs = ["code"] * 3000 + [None] * 1000 + ["rare"] * 40
    docs_df = documents(
        spark, [(i, make_text(i, lang)) for i, lang in enumerate(langs)], lang=langs
    )
    labels_df = labels(
        spark, [(i, 1 - i % 2 if i % 4 < 2 else None) for i in range(len(langs))]
    )
    verdicts_df = quality_rules.apply_rules(
        docs_df, quality_rules.calibrate(docs_df, labels_df)
    )
    held_out_groups = verdicts_df.where("doc_id % 4 >= 2").groupBy(
        "document.lang", F.expr("doc_id % 2 = 0")
    )
    rejection_rates = {
        (lang, is_good): rate
        for lang, is_good, rate in rows(
            held_out_groups.agg(F.expr("avg(int(NOT kept))"))
        )
    }
    assert (
        rejection_rates["code", True] <= 0.05 and rejection_rates["code", False] > 0.5
    )
    assert rejection_rates[None, True] == 0 and rejection_rates[None, False] == 1
    assert rejection_rates["rare", True] == rejection_rates["rare", False] == 0


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert quality_rules.apply_rules(
        docs_df, quality_rules.calibrate(docs_df, labels(spark, [(1, 1)]))
    ).isEmpty()
