"""Tests for suggested repairs, using synthetic malformed and incomplete records."""

from corkwise.quality import repairs
from corkwise.schemas import RAW_COLUMNS
from corkwise.warehouse.model import read_warehouse
from corkwise.warehouse.load import WarehouseStore
from corkwise.warehouse.repair import repair
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, rows, table, write_tables


def test_only_shifted_records_are_realigned(spark):
    fields = " then fig.;Reserva;90;20;Mendoza;Uco;;Ana;@ana;T;V;W".split(";")
    shifted = dict(zip(RAW_COLUMNS, fields))
    non_matching = [
        shifted | override
        for override in ({"id": "7"}, {"winery": "W"}, {"points": "88"})
    ]
    non_matching.append({"id": "x1", "description": "Plum.", "points": "90"})
    realigned_df = repairs.realign_broken_records(
        table(spark, "raw_reviews", [shifted, shifted, *non_matching])
    )
    assert realigned_df.columns == list(RAW_COLUMNS[2:])
    assert rows(realigned_df) == [tuple(fields)] * 2


def test_unpriced_record_is_matched_to_priced_duplicates(spark):
    prices_by_title = {"twins": ["20", "22.5", "", "N/A", "abc"]}
    prices_by_title |= {"unpriced": [None, ""], "priced": ["9", "9"]}
    records = [
        {"title": title, "price": price}
        for title, prices in prices_by_title.items()
        for price in prices
    ]
    records.append({"title": "priced", "description": "Another note."})
    duplicates_df = repairs.find_unpriced_duplicates(
        table(spark, "raw_reviews", records)
    )
    assert rows(duplicates_df) == [("twins", None, None, 20.0, 22.5)]


def test_country_is_suggested_only_when_winery_has_dominant_country(
    spark, tmp_path, at_any_size
):
    regions_by_winery = {
        1: [1] * 9 + [2, None, 99],
        2: [1, 2, None],
        3: [None],
        None: [1, None],
    }
    pairs = [
        (winery, region)
        for winery, regions in regions_by_winery.items()
        for region in regions
    ]
    input_dir = write_tables(
        tmp_path,
        countries=[
            {"country_id": 1, "name": "CHILE"},
            {"country_id": 2, "name": "SPAIN"},
        ],
        provinces=[{"province_id": key, "country_id": key} for key in (1, 2)],
        regions=[{"region_id": key, "province_id": key} for key in (1, 2)],
        reviews=[
            {"review_id": review_id, "winery_id": winery, "region_id": region}
            for review_id, (winery, region) in enumerate(pairs)
        ],
    )
    suggestions_df = repairs.suggest_missing_countries(read_warehouse(spark, input_dir))
    assert_same_rows(
        suggestions_df, [(review_id, 1, 1, "CHILE", 10, 0.9) for review_id in (10, 11)]
    )


def test_repair_produces_valid_warehouse_and_is_idempotent(spark, tmp_path):
    invalid_warehouse = read_warehouse(
        spark, write_tables(tmp_path, **generate_edge_case_tables())
    )
    store = WarehouseStore(spark, str(tmp_path / "store"))
    total_copies = repair(invalid_warehouse, store).groupBy().sum("copies").first()[0]
    assert total_copies == invalid_warehouse.reviews.count()
    repaired_warehouse = store.read()
    assert repair(repaired_warehouse, store).where("copies > 1").isEmpty()
    for before_df, after_df in zip(repaired_warehouse, store.read()):
        assert_same_rows(after_df, before_df)
