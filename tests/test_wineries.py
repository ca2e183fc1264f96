"""Test winery name clustering and entity resolution. The misspelled names are synthetic."""

import unicodedata
from collections import Counter
from itertools import combinations

from corkwise.functions.duckdb_sql import VALID_ID
from corkwise.quality.queries import resolve_winery_identities, winery_name_clusters
from tests.brute_force import clusters, one_edit_apart
from tests.support import assert_same_rows, run_duckdb_query, rows, write_tables


def compute_expected_clusters(folder):
    counts = Counter()
    wineries = run_duckdb_query(
        folder, f"SELECT winery FROM raw_reviews WHERE {VALID_ID}"
    )
    for (winery,) in rows(wineries):
        decomposed = unicodedata.normalize("NFD", (winery or "").strip(" "))
        counts[
            "".join(c for c in decomposed if unicodedata.category(c)[0] != "M").lower()
        ] += 1
    del counts[""]
    edges = [pair for pair in combinations(counts, 2) if one_edit_apart(*pair)]
    return [
        (name, counts[name], min(cluster, key=lambda n: (-counts[n], n)), len(cluster))
        for cluster in clusters(edges + list(zip(counts, counts)))
        for name in cluster
    ]


def test_clusters_match_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        winery_name_clusters(spark, data_dir), compute_expected_clusters(data_dir)
    )


def test_clusters_match_reference_on_edge_case_names(spark, tmp_path, at_any_size):
    names = [
        "Peña",
        " PENA ",
        "pen",
        "penna",
        "pnea",
        "Peña\t",
        "a",
        "b",
        "́",
        " ",
        None,
    ]
    names += ["Søl", "Sol", "Κτήμα", "κτημα", "x" * 300, "x" * 150 + "y" + "x" * 150]
    raw = [{"id": "1", "winery": name} for name in names] + [
        {"id": "x", "winery": "pea"}
    ]
    input_dir = write_tables(tmp_path, raw_reviews=raw)
    assert_same_rows(
        winery_name_clusters(spark, input_dir), compute_expected_clusters(input_dir)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    assert rows(winery_name_clusters(spark, input_dir)) == []
    assert rows(resolve_winery_identities(spark, input_dir)) == []


def test_resolves_winery_names_to_producers(spark, tmp_path, at_any_size):
    cases = [
        # Input: winery, country, province, title. Expected: producer, producer country, evidence.
        (
            "Alto Sur",
            "Chile",
            "Maipo",
            "Alto Sur 2019 Syrah",
            "Alto Sur",
            "Chile",
            "own_title",
        ),
        (
            "alto sur\t",
            "chile",
            "Maipo",
            "Alto Sur NV Brut",
            "Alto Sur",
            "Chile",
            "own_title",
        ),
        ("Ato Sur", "Chile", None, "Alto Sur 2020 Syrah", "Alto Sur", "Chile", "title"),
        ("Alto Sr", "Chile", "Maipo", None, "Alto Sur", "Chile", "neighbour"),
        (
            "Alto Sur",
            "N/A",
            None,
            "Alto Sur 2018 Syrah",
            "Alto Sur",
            "Chile",
            "own_title",
        ),
        ("Alto Su", "Chile", "Itata", None, "Alto Su", "Chile", "none"),
        (
            "Alto Sul",
            "Chile",
            "Maipo",
            "Alto Sul 2019 Syrah",
            "Alto Sul",
            "Chile",
            "own_title",
        ),
        (
            "Alto Sur",
            "Spain",
            "Rioja",
            "Alto Sur 2019 Viura",
            "Alto Sur",
            "Spain",
            "own_title",
        ),
        (
            "Vna Real",
            "Spain",
            "Rioja",
            "Viña Real 2015 Viura",
            "Viña Real",
            "Spain",
            "title",
        ),
        (
            "Casa 1904",
            None,
            None,
            "Casa 1904 2011 Syrah",
            "Casa 1904",
            None,
            "own_title",
        ),
    ]
    columns = ("winery", "country", "province", "title")
    raw = [
        {"id": "1", **dict(zip(columns, case))} for case in [*cases, ("N/A",), (" ",)]
    ]
    result = resolve_winery_identities(spark, write_tables(tmp_path, raw_reviews=raw))
    rows_by_key = {(row.winery, row.country): row for row in result.collect()}
    assert len(rows_by_key) == len(cases)
    identities = set()
    for winery, country, _, _, producer, producer_country, evidence in cases:
        row = rows_by_key[winery, None if country in (None, "N/A") else country.upper()]
        assert (row.producer, row.evidence, row.review_count) == (producer, evidence, 1)
        assert row.n_namesakes == (2 if producer == "Alto Sur" else 1)
        identities.add((row.producer_id, producer, producer_country))
    assert len(identities) == len({identity[0] for identity in identities}) == 6
