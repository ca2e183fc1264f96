"""Reference reader that parses a data folder's archived exports with Python's `csv` module."""

import csv
import io

import pyarrow.parquet as pq


def contents(folder):
    """Return the raw bytes of each file, keyed by file ID."""
    files = pq.read_table(f"{folder}/review_files.parquet").to_pylist()
    return {file["file_id"]: file["content"] for file in files}


def read_records(folder):
    """Yield `(file_id, fields)` for every record, regardless of its field count."""
    for file_id, content in contents(folder).items():
        reader = csv.reader(
            io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
        )
        yield from ((file_id, fields) for fields in list(reader)[1:] if fields)


def staged(folder):
    """Return the expected staging table rows, with the file ID as the first column."""

    def parse_field(text):
        decoded = "".join(
            c.encode("latin-1").decode("cp1252", "ignore") or c for c in text
        )
        return None if text in ("\\N", "NULL") else decoded

    return [
        (file_id, *map(parse_field, fields))
        for file_id, fields in read_records(folder)
        if len(fields) == 14
    ]
