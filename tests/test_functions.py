"""Tests for the scalar parsing, name comparison, rounding and hashing functions."""

from decimal import Decimal
from itertools import product

from pyspark.sql import Window
from pyspark.sql import functions as F

from corkwise.analysis.queries import cleaning_summary
from corkwise.functions.hashing import fingerprint
from corkwise.functions.money import exact_mean, format_label, format_money
from corkwise.functions.names import name_key, trimmed_name
from corkwise.functions.parsing import (
    is_valid_id,
    lenient_number,
    strict_points,
    strict_price,
)
from corkwise.quality.queries import column_profile
from corkwise.sources.tables import create_local_table
from corkwise.streaming.queries import stream_deduplicate_reviews
from corkwise.warehouse.queries import build_warehouse
from tests.support import assert_same_rows, rows, write_tables


def apply_column_functions(spark, texts, *functions):
    df = create_local_table(spark, [(text,) for text in texts], "text string")
    return rows(df.select(*[function(F.col("text")) for function in functions]))


def test_strict_and_lenient_number_parsing(spark):
    unparseable = [None, "", "abc", "1,5", "12d", "0x1p3", "NaN", "inf", "1e999"]
    unparseable += ["5\n", "\t5", "٥", "."]
    expected = {
        "87": (87, Decimal(87), 87.0),
        "0" * 40 + "87": (87, Decimal(87), 87.0),
        "12.345": (None, Decimal("12.35"), 12.345),
        "1.004" + "9" * 50: (None, Decimal("1.00"), 1.005),
        "-5": (None, None, -5.0),
        **dict.fromkeys(["+5", "5.", " 5 "], (None, None, 5.0)),
        ".5": (None, None, 0.5),
        "1e2": (None, None, 100.0),
        "99999999.995": (None, None, 99999999.995),
        "2147483647": (2147483647, None, 2147483647.0),
        "2147483648": (None, None, 2147483648.0),
        **dict.fromkeys(unparseable, (None, None, None)),
    }
    actual = apply_column_functions(
        spark, expected, strict_points, strict_price, lenient_number
    )
    assert dict(zip(expected, actual)) == expected


def test_id_validation(spark):
    assert (
        apply_column_functions(spark, ["0", "007", "9" * 40], is_valid_id)
        == [(True,)] * 3
    )
    invalid_ids = [None, "", "-1", "1.0", "x1", " 1", "1\n", "١"]
    assert apply_column_functions(spark, invalid_ids, is_valid_id) == [(False,)] * len(
        invalid_ids
    )


def test_only_spaces_are_trimmed(spark):
    trimmed = apply_column_functions(
        spark, [" a b ", "a\t", "\xa0", "  ", None], trimmed_name
    )
    assert trimmed == [("a b",), ("a\t",), ("\xa0",), (None,), (None,)]


EQUIVALENT_NAMES = [
    ("Rosé", "ROSE"),
    ("Weißburgunder Søren", "weissburgunder soren"),
    ("Henri Ⅳ", "Henri IV"),
    ("Cuvée №5", "Cuvee No5"),
    ("ǅuro", "Džuro"),
    ("Ἀμπελών", "Αμπελων"),
    ("Արենի", "ԱՐԵՆԻ"),
    ("Ма\u0439", "маи\u0306"),
    ("יֶקֶב", "יקב"),
    ("ワイン", "わいん"),
]


def test_name_key_grouping_and_ordering_match_unicode_collation(spark):
    texts = {f"x{chr(code_point)}y" for code_point in range(0x3000)} | {
        "",
        " ",
        "a b",
        "ab",
        "ab ",
    }
    texts |= {name for pair in EQUIVALENT_NAMES for name in pair}
    names_df = create_local_table(
        spark, [(text,) for text in texts], "name string"
    ).select(
        "name",
        name_key("name").alias("key"),
        F.collate("name", "UNICODE_CI_AI").alias("collated"),
    )
    ranks = [
        F.dense_rank().over(Window.orderBy(column)) for column in ("key", "collated")
    ]
    assert all(
        key_rank == collation_rank
        for key_rank, collation_rank in rows(names_df.select(*ranks))
    )


def test_warehouse_load_merges_equivalent_names_in_any_script(
    spark, tmp_path, at_any_size
):
    name_variants = [name for pair in EQUIVALENT_NAMES for name in pair]
    records = [{"id": str(i), "winery": name} for i, name in enumerate(name_variants)]
    warehouse_df = build_warehouse(spark, write_tables(tmp_path, raw_reviews=records))
    assert_same_rows(
        warehouse_df.select("winery"), 2 * [(first,) for first, _ in EQUIVALENT_NAMES]
    )


def test_rounds_half_away_from_zero(spark):
    cases = {
        (Decimal("20.25"), 2): (Decimal("10.125"), "10.13"),
        (Decimal("-20.25"), 2): (Decimal("-10.125"), "-10.13"),
        (Decimal("1200.50"), 1): (Decimal("1200.5"), "1,200.50"),
        (Decimal("0.01"), 20_000): (Decimal("0.000001"), "0.00"),
        (Decimal("10000000499999.99"), 10**12): (Decimal("10"), "10.00"),
    }
    mean = exact_mean(F.col("total"), F.col("n"))
    totals_df = create_local_table(spark, cases, "total decimal(30,2), n long")
    assert rows(totals_df.select(mean, format_money(mean))) == list(cases.values())
    values_df = create_local_table(spark, [(1200.125,), (None,)], "value double")
    assert rows(values_df.select(format_label("value"))) == [("1200.13",), (None,)]


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    combinations = list(product([None, "", "a", "b", "ab"], repeat=3))
    df = create_local_table(spark, combinations, "x string, y string, z string")
    assert len(set(rows(df.select(fingerprint("x", "y", "z"))))) == len(combinations)


def test_hash_collision_does_not_deduplicate_distinct_reviews(spark, tmp_path):
    # These two synthetic notes have the same xxHash value for any seed.
    padding = "x" * 24
    notes = [
        f"!!!~~~~!{padding}!!!!~!~~{padding}",
        f'5#j^"SK"{padding}!!!!81>g{padding}',
    ]
    records = [
        {"delivery_id": i, "id": "1", "description": note}
        for i, note in enumerate(notes)
    ]
    folder = write_tables(tmp_path, raw_reviews=records, review_feed=records)
    assert cleaning_summary(spark, folder).first().rows_out == 2
    assert (
        column_profile(spark, folder)
        .where("column_name = 'description'")
        .first()
        .n_distinct
        == 2
    )
    assert stream_deduplicate_reviews(spark, folder).count() == 2
