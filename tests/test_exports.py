"""Check that the CSV readers return the same records as Python's `csv` module."""

import csv
import math
import random
import re
import time
from collections import Counter

import pytest

from corkwise.analysis.cleaning import UNKNOWN
from corkwise.functions.parsing import MISSING_TOKENS
from corkwise.plans.chart_job import clean_export
from corkwise.plans.queries import read_csv_for_analysis, read_csv_staging
from corkwise.quality.queries import csv_file_audit
from corkwise.schemas import CONTENT_COLUMNS, ORIGIN_COLUMNS, RAW_COLUMNS
from corkwise.sources.archive import read_as_archive, restore_exports
from corkwise.sources.exports import (
    ExportLayoutError,
    read_for_analysis,
    read_staging_records,
)
from corkwise.sources.versioned import VersionedTable
from corkwise.streaming.queries import stream_csv_ingest
from tests.plain_csv import contents, read_records, staged
from tests.support import (
    HEADER,
    assert_same_rows,
    get_executed_plans,
    make_export_bytes,
    rows,
    settings,
    write_tables,
)


def make_malformed_exports():
    """Generate synthetic export files with deliberately malformed content."""
    rng = random.Random(0)
    fragments = [
        "",
        "",
        "7",
        "42",
        "a",
        "é",
        " ",
        "\t",
        ";",
        '"',
        '""',
        "\n",
        "\\",
        "\\N",
        "NULL",
    ]
    fragments += ["N/A", "\x92", "\x81", "#", "1e2", "'", ","]

    def make_record(line_breaks):
        fields = []
        for _ in range(rng.choice([14] * 6 + [2, 13, 15, 20])):
            text = "".join(
                rng.choices(fragments + line_breaks, k=rng.choice([1, 1, 3]))
            )
            must_quote = re.search('[;"\r\n]', text) or rng.random() < 0.1
            fields.append('"' + text.replace('"', '""') + '"' if must_quote else text)
        return ";".join(fields)

    base_export = make_export_bytes(*[make_record([]) for _ in range(400)])
    return [
        base_export,
        make_export_bytes(*[make_record(["\r\n", "\r"]) for _ in range(400)]),
        make_export_bytes("", make_record([]), "", "", "8" + ";" * 13, end=""),
        make_export_bytes("  ", "9;" + "x" * 70_000 + ";" * 12),
        make_export_bytes(),
        b"",
        base_export,
        b"",
    ]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    files = [
        {"file_id": file_id, "file_name": "../_x", "content": content}
        for file_id, content in enumerate(make_malformed_exports(), start=-2)
    ]
    return write_tables(tmp_path_factory.mktemp("archive"), review_files=files)


def is_valid(raw_id):
    return bool(re.fullmatch("[0-9]+", raw_id or ""))


def test_staging_matches_csv_module(spark, folder):
    assert_same_rows(read_csv_staging(spark, folder), staged(folder))


def test_streaming_ingest_matches_csv_module(spark, folder):
    loadable = [record for record in staged(folder) if is_valid(record[1])]
    assert_same_rows(stream_csv_ingest(spark, folder), loadable)


def test_analysis_reader_matches_csv_module(spark, folder):
    def parse_field(position, text):
        if position not in (4, 5):
            return None if text in MISSING_TOKENS else text
        is_numeric = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if is_numeric and math.isfinite(float(text)) else None

    expected = [
        (
            file_id,
            *[
                parse_field(*cell)
                for cell in enumerate(fields + [""] * (14 - len(fields)))
            ],
        )
        for file_id, fields in read_records(folder)
        if len(fields) <= 14
    ]
    actual_df = read_csv_for_analysis(spark, folder)
    assert_same_rows(actual_df, expected)
    assert actual_df.count() == len(expected)


def test_file_audit(spark, folder):
    status_counts = Counter(
        (
            file_id,
            (
                0
                if len(fields) < 14
                else 1 if len(fields) > 14 else 2 + is_valid(fields[0])
            ),
        )
        for file_id, fields in read_records(folder)
    )
    files, expected = contents(folder), []
    for file_id, content in files.items():
        counts = [status_counts[file_id, status] for status in range(4)]
        duplicate_ids = [
            other_id
            for other_id in files
            if other_id < file_id and files[other_id] == content
        ]
        expected.append(
            (file_id, sum(counts), *counts, min(duplicate_ids, default=None))
        )
    assert_same_rows(csv_file_audit(spark, folder), expected)


def test_archive_round_trip(spark, data_dir):
    archive_df = read_as_archive(spark, restore_exports(spark, data_dir))
    assert dict(rows(archive_df.select("file_id", "content"))) == contents(data_dir)


@pytest.mark.parametrize(
    "note", ['one\ntwo; "three"', 'one\r\n";"\r\n\r\n' + "two\r\n" * 70]
)
def test_large_file_is_split_across_partitions(spark, tmp_path, note):
    escaped = note.replace('"', '""')
    lines = [f'{i};5" pot;"{escaped}";"{escaped}"' + ";" * 10 for i in range(200)]
    (tmp_path / "big.csv").write_bytes(make_export_bytes(*lines))
    conf = {
        "spark.sql.files.maxPartitionBytes": str(5 * len(lines[0]) - 9),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        staging_df = read_staging_records(spark, str(tmp_path))
        assert staging_df.select("source_offset").distinct().count() > 30
        assert staging_df.selectExpr("spark_partition_id()").distinct().count() >= 8
        expected = [(str(i), '5" pot', note, note, "loadable") for i in range(200)]
        assert_same_rows(staging_df.select(*RAW_COLUMNS[:4], "status"), expected)


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    rng = random.Random(0)
    notes = ["one\r\ntwo", *[rng.randbytes(250).hex() for _ in range(2000)]]
    content = make_export_bytes(
        *[f'{i};;"{note}"' + ";" * 11 for i, note in enumerate(notes)]
    )
    (tmp_path / "a.csv").write_bytes(content)
    bytes_before = get_shuffle_write_bytes()
    actual = rows(read_for_analysis(spark, str(tmp_path)).select("description"))
    assert 0 < get_shuffle_write_bytes() - bytes_before < len(content) / 10
    assert_same_rows(actual, [(note,) for note in notes])


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_quote_state_is_tracked_across_batches_and_splits(
    spark, tmp_path, at_any_size, batch_rows
):
    # Synthetic input with deliberately garbled notes and an unterminated quote.
    rng = random.Random(0)
    notes = ["".join(rng.choices(["a", ";", '"', "\r\n"], k=5)) for _ in range(150)]
    lines = [
        '{};5" pot;"{}"'.format(i, note.replace('"', '""'))
        for i, note in enumerate(notes)
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            make_export_bytes(*lines, '150;;"open', "151;;last")
        )
    conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, conf):
        staging_df = read_staging_records(spark, str(tmp_path)).orderBy(*ORIGIN_COLUMNS)
        expected = [(str(i), note) for i, note in enumerate([*notes, '"open', "last"])]
        assert rows(staging_df.select("id", "description")) == 2 * expected


@pytest.mark.parametrize("other_note", ["plain", '"quoted\r\nbreak"'])
def test_splits_records_only_on_crlf_without_data_loss(spark, tmp_path, other_note):
    bare_lf_record = "1;;a\nb" + ";" * 11 + "Alto\nSur"
    edge_cases = [
        bare_lf_record,
        "2" + ";" * 21_000,
        "   ",
        HEADER,
        f"3;;{other_note}" + ";" * 11,
    ]
    (tmp_path / "a.csv").write_bytes(make_export_bytes(*edge_cases[:3]))
    (tmp_path / "b.csv").write_bytes(make_export_bytes(*edge_cases))
    expected = [
        *2 * [("1", "a\nb", "Alto\nSur", "loadable")],
        *2 * [("2", "", "", "too_many_fields"), ("   ", "", "", "too_few_fields")],
        ("ID", "description", "winery", "corrupt_id"),
        ("3", other_note.strip('"'), "", "loadable"),
    ]
    staging_df = read_staging_records(spark, str(tmp_path))
    assert_same_rows(
        staging_df.select("id", "description", "winery", "status"), expected
    )
    expected_ids = [(row[0],) for row in expected if row[0] != "2"]
    assert_same_rows(read_for_analysis(spark, str(tmp_path)).select("id"), expected_ids)


@pytest.mark.parametrize(
    "separator, encoding, line_end",
    [(",", "UTF-8-sig", "\n"), ("|", "UTF-16", "\r\n"), ("\t", "Windows-1252", "\r\n")],
)
def test_cleaning_is_consistent_across_csv_formats(
    spark, tmp_path, separator, encoding, line_end
):
    note = f'Ñ{separator} "q"{line_end}€'
    header = ["Lot no.", *reversed(CONTENT_COLUMNS), "area"]
    review = {"description": note, "points": "90", "price": "20"}
    extra_values = [("1", "north"), ("1.0", "north"), ("", "7"), ("2", "N/A")]
    with open(tmp_path / "a.csv", "w", encoding=encoding, newline="") as file:
        writer = csv.DictWriter(
            file, header, delimiter=separator, lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(
            {"Lot no.": lot, "area": area, **review} for lot, area in extra_values
        )
    cleaned_df = clean_export(spark, str(tmp_path), separator, encoding)
    expected = [(note, "north", 1.0), (note, "7", None), (note, UNKNOWN, 2.0)]
    assert cleaned_df.columns == [*CONTENT_COLUMNS, "area", "lot no."]
    assert_same_rows(cleaned_df.select("description", "area", "`lot no.`"), expected)


def test_cleaning_avoids_redundant_scans(spark, tmp_path):
    lines = ['1;US;"one\r\ntwo"' + ";" * 12 + "5", "2;US;plain" + ";" * 12 + "6b"]
    (tmp_path / "a.csv").write_bytes(make_export_bytes(*lines, header=f"{HEADER};lot"))
    start_time = time.time()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        cleaned_df = clean_export(spark, str(tmp_path)).select("description", "lot")
        assert_same_rows(cleaned_df, [("one\r\ntwo", "5"), ("plain", "6b")])
    plans = [
        plan
        for plan in get_executed_plans(spark, start_time)
        if "CollectLimit" not in plan
    ]
    scans = re.findall("FileScan .*", "\n".join(plans))
    scan_counts = {
        "files": sum(scan.startswith("FileScan text") for scan in scans),
        "stored lines": sum("run#" in scan for scan in scans),
        "extra columns": sum(
            "lot#" in scan and "description#" not in scan for scan in scans
        ),
    }
    assert scan_counts == {"files": 2, "stored lines": 3, "extra columns": 1}
    assert any("PushedFilters: [IsNotNull(malformed_record)]" in scan for scan in scans)


@pytest.mark.parametrize("with_regular_file", [False, True])
def test_malformed_headers_and_duplicate_records(
    spark, tmp_path, at_any_size, with_regular_file
):
    # Synthetic files that are deliberately malformed.
    files = [
        make_export_bytes(*2 * ['1;;"a\r\nb"', "1;;", ""], "NULL;;" + "x" * 200),
        make_export_bytes("2;;behind two lines", header='"I\r\nD";country'),
        make_export_bytes("3;;behind an empty line", header=""),
        make_export_bytes("4;;in a header that never ends", header='"ID;country'),
        make_export_bytes(header="nothing else"),
        b"",
    ]
    expected = [*2 * [("1", "a\r\nb"), ("1", "")], (None, "x" * 200)]
    expected += [("2", "behind two lines"), ("3", "behind an empty line")]
    if with_regular_file:
        files.append(make_export_bytes("5;;plain"))
        expected.append(("5", "plain"))
    for i, content in enumerate(files):
        (tmp_path / f"{i}.csv").write_bytes(content)
    staging_df = read_staging_records(spark, str(tmp_path))
    assert_same_rows(staging_df.select("id", "description"), expected)


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    fields = "1;US;d;;90;20;p;r;;t;h;title;v;w".split(";")
    reversed_header = ";".join(reversed(HEADER.split(";")))
    (tmp_path / "usual.csv").write_bytes(make_export_bytes(";".join(fields)))
    (tmp_path / "odd [name] 100%.csv").write_bytes(
        make_export_bytes(";".join(reversed(fields)), header=reversed_header)
    )
    actual_df = read_for_analysis(spark, str(tmp_path))
    assert rows(actual_df.select("id", "price", "winery")) == [("1", 20.0, "w")] * 2


def test_missing_required_column_raises(spark, tmp_path):
    header = HEADER.replace("price", "x")
    (tmp_path / "a.csv").write_bytes(make_export_bytes("1" + ";" * 13, header=header))
    with pytest.raises(ExportLayoutError, match="lacks price"):
        read_for_analysis(spark, str(tmp_path)).collect()


def test_id_column_is_optional(spark, tmp_path):
    without_id = make_export_bytes(
        "US;d;;90;20;p;r;;t;h;title;v;w", header=HEADER.removeprefix("ID;")
    )
    (tmp_path / "a.csv").write_bytes(without_id)
    actual_df = read_for_analysis(spark, str(tmp_path))
    assert rows(actual_df.select("id", "country", "price", "winery")) == [
        (None, "US", 20.0, "w")
    ]


def test_records_with_too_many_fields_can_be_quarantined(spark, tmp_path):
    export_dir = tmp_path / "exports"
    malformed_record = '2;"a;b"' + ";" * 13
    export_dir.mkdir()
    (export_dir / "a.csv").write_bytes(
        make_export_bytes("1" + ";" * 13, malformed_record, "3;short")
    )
    quarantine = VersionedTable(spark, str(tmp_path / "set_aside"))
    assert rows(read_for_analysis(spark, str(export_dir), quarantine).select("id")) == [
        ("1",),
        ("3",),
    ]
    assert rows(quarantine.read().select("malformed_record")) == [(malformed_record,)]
