"""Parse delimited text files into records and fields, in parallel within each file.

Spark's CSV reader uses one task per file in multiline mode, treats any line feed as a record
terminator, and skips lines containing only spaces. This module therefore reads files as text and
splits them on their line endings.

An initial scan of the raw lines flags irregular files: those with a different header or a quoted
line break. In regular files, every line except the header is a record. For irregular files, quote
state is tracked within each partition, in runs of consecutive lines no larger than one Arrow batch.
Only quote state is propagated between runs, and only headers and multiline records are shuffled.
"""

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from corkwise.operators.joins import Lookup, lookup_join
from corkwise.schemas import ORIGIN_COLUMNS
from corkwise.sources.scratch import checkpoint, scratch_table
from corkwise.sources.tables import literal_path

# Maps each supported Python codec to the Spark charset used to decode it.
_CHARSETS = {
    "ascii": "US-ASCII",
    "cp1252": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1",
    "utf-8": "UTF-8",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
}
# Windows-1252 differs from ISO-8859-1 only in these bytes; unassigned ones keep their code points.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)

_IN_QUOTES = r'(?:[^"]++|"")*+'
_SPLIT_COLUMNS = ("source_file", "source_offset")
_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Dialect:
    """File format options. A field that starts with a double quote extends to the closing quote."""

    separator: str = ";"
    encoding: str = "ISO-8859-1"
    line_end: str = "\r\n"

    def __post_init__(self):
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"Not a usable separator: {self.separator!r}")
        if self.codec not in _CHARSETS:
            raise ValueError(f"The encoding must be one of {', '.join(_CHARSETS)}")

    @property
    def codec(self) -> str:
        return codecs.lookup(self.encoding).name

    @property
    def field_pattern(self) -> str:
        return f'(?:"{_IN_QUOTES}")?+[^{re.escape(self.separator)}]*+'

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, separator: str, encoding: str
    ) -> "Dialect":
        """Build a dialect, inferring the byte order and line ending from a header in the folder."""

        def read_first_terminated_line(dialect: Dialect) -> bytes:
            df = _first_lines(
                read_lines(spark.read, folder, replace(dialect, line_end="\n"))
            )
            first_row = df.where(
                F.length("line") < F.col("_metadata.file_size")
            ).first()
            return first_row.line if first_row else dialect.encode("\r")

        codec = codecs.lookup(encoding).name.removesuffix("-sig")
        if codec == "utf-16":
            codec += (
                "-le"
                if read_first_terminated_line(cls()).startswith(codecs.BOM_UTF16_LE)
                else "-be"
            )
        dialect = cls(separator, codec)
        has_crlf = read_first_terminated_line(dialect).endswith(dialect.encode("\r"))
        return dialect if has_crlf else replace(dialect, line_end="\n")

    def encode(self, text: str) -> bytes:
        return text.encode(self.codec)

    def decode(self, line: Column) -> Column:
        text = F.decode(line, _CHARSETS[self.codec])
        if self.codec != "cp1252":
            return text

        def translate_c1_controls(decoded: Column) -> Column:
            # Every C1 control character starts with byte C2 in UTF-8, which is cheap to check for.
            has_controls = decoded.contains(F.expr("string(X'C2')"))
            translated = F.translate(decoded, _C1_CONTROLS, _WINDOWS_1252)
            return F.when(has_controls, translated).otherwise(decoded)

        return F.transform(F.array(text), translate_c1_controls)[0]

    def skim(self, line: Column) -> Column:
        """Convert a line to text suitable only for matching quotes, separators and digits."""
        # In all encodings except UTF-16, ASCII characters can be matched in the raw bytes.
        can_skip_decoding = self.encode(self.separator) == self.separator.encode()
        return line.cast("string") if can_skip_decoding else self.decode(line)

    def fields(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields."""

        def unquote(field: Column) -> Column:
            stripped = F.regexp_replace(field, f'^"({_IN_QUOTES})"', "$1")
            unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
            return F.when(field.startswith('"'), unescaped).otherwise(field)

        separator = re.escape(self.separator)
        terminated = F.concat(record, F.lit(self.separator))
        field_regex = F.lit(f"({self.field_pattern}){separator}")
        parsed = F.transform(F.regexp_extract_all(terminated, field_regex, 1), unquote)
        return F.when(record.contains('"'), parsed).otherwise(
            F.split(record, separator, -1)
        )

    def ends_in_quotes(self, text: Column) -> Column:
        """Return whether text that starts outside quotes ends inside a quoted field."""
        separator = re.escape(self.separator)
        field_regex = f'(?:"{_IN_QUOTES}"|(?!"))[^{separator}]*+'
        return text.contains('"') & text.rlike(
            rf'\A(?:{field_regex}{separator})*+"{_IN_QUOTES}\z'
        )


class Records(NamedTuple):
    """Parsed records, the header of the first file, and the headers of any irregular files.

    Each row has the `ORIGIN_COLUMNS`, the `record` text, its `fields` and its file's `header`.
    Filters on the `skimmed` column (see `Dialect.skim`) run before the record is parsed.
    """

    rows: DataFrame
    usual_header: list[str]
    own_headers: DataFrame | None

    def layouts(self, limit: int) -> set[tuple[str, ...]]:
        """Return the distinct headers. A result larger than `limit` may be incomplete."""
        others = (
            []
            if self.own_headers is None
            else self.own_headers.distinct().take(limit + 1)
        )
        return {tuple(self.usual_header), *(tuple(header) for (header,) in others)} - {
            ()
        }


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, dialect: Dialect
) -> DataFrame:
    """Read each `line` of a folder's files as bytes, with `source_file` and `source_offset`."""
    reader = reader.options(lineSep=dialect.line_end, encoding=_CHARSETS[dialect.codec])
    return reader.text(literal_path(folder)).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS source_offset",
        "binary(value) AS line",
    )


def split_records(lines_df: DataFrame, dialect: Dialect) -> Records:
    """Parse `read_lines` output, or one micro-batch of it, into records, skipping empty lines."""
    line = F.col("line")
    row_id = F.monotonically_increasing_id().alias("source_row")
    first_row = (
        _first_lines(lines_df)
        .select(line, _parse_header(dialect.decode(line), dialect))
        .first()
    )
    header_line, default_header = (
        (F.lit(bytes(first_row[0])), first_row[1]) if first_row else (F.lit(b""), [])
    )

    def parse_regular_files(regular_df: DataFrame) -> DataFrame:
        header = F.lit(default_header).cast("array<string>").alias("header")
        data_df = regular_df.where((line != header_line) & (F.length(line) > 0))
        text_columns = dialect.decode(line).alias("record"), dialect.skim(line).alias(
            "skimmed"
        )
        return data_df.select(*_SPLIT_COLUMNS, row_id, *text_columns, header)

    files_df = checkpoint(_flag_irregular_files(lines_df, header_line, dialect))
    any_irregular, all_irregular = files_df.agg(
        F.some("irregular"), F.every("irregular")
    ).first()
    if not any_irregular:
        records_df = parse_regular_files(lines_df)
        headers_df = None
    else:
        irregular_files = Lookup(
            files_df.where("irregular").select("source_file"), ["source_file"]
        )
        irregular_df = irregular_files.join(lines_df.select("*", row_id), "left_semi")
        if not irregular_files.is_small:
            # Restore line order after the shuffle join, since long runs need consecutive lines.
            irregular_df = irregular_df.repartition(
                *_SPLIT_COLUMNS
            ).sortWithinPartitions(*ORIGIN_COLUMNS)
        records_df, headers_df = _attach_file_headers(
            *_merge_multiline_records(irregular_df, dialect), dialect
        )
        if not all_irregular:
            records_df = records_df.unionByName(
                parse_regular_files(irregular_files.join(lines_df, "left_anti"))
            )
    # Use a generator so downstream filters don't re-split the record for each field they reference.
    fields = F.explode(F.array(dialect.fields(F.col("record"))))
    return Records(records_df.withColumn("fields", fields), default_header, headers_df)


def _first_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where("source_offset = 0")


def _parse_header(text: Column, dialect: Dialect) -> Column:
    return dialect.fields(F.regexp_replace(text, r"^\uFEFF", "")).alias("header")


def _flag_irregular_files(
    lines_df: DataFrame, header_line: Column, dialect: Dialect
) -> DataFrame:
    """Return one row per file with an `irregular` flag.

    A file is regular if it has no quoted line breaks and `header_line` occurs exactly once, as its
    first line.
    """
    line, row_id = F.col("line"), F.col("source_row")
    text = dialect.skim(line)
    by_file = lines_df.withColumn(
        "source_row", F.monotonically_increasing_id()
    ).groupBy("source_file")
    header_is_first = F.min(F.when(line == header_line, row_id)) == F.min(
        F.when(F.col("source_offset") == 0, row_id)
    )
    is_regular = (
        header_is_first
        & (F.count_if(line == header_line) == 1)
        & ~F.bool_or(dialect.ends_in_quotes(text))
    )
    return by_file.agg(is_regular.eqNullSafe(False).alias("irregular"))


def _merge_multiline_records(
    lines_df: DataFrame, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    """Reassemble records with quoted line breaks. An unclosed quote does not merge any lines.

    Returns the header records and the data records. Headers are materialized with the multiline
    records to avoid an extra pass. All other lines stay in their partitions.
    """
    file_window = Window.partitionBy("source_file").orderBy("source_offset", "run")
    # Full lines don't benefit from Parquet dictionary encoding, so use stronger compression.
    lines_df = scratch_table(_with_quote_state(lines_df, dialect), compression="zstd")
    runs_df = lines_df.groupBy(*_SPLIT_COLUMNS, "run").agg(
        *[F.max_by(state, "source_row").alias(state) for state in _QUOTE_STATE_COLUMNS],
        *[
            F.count_if(~F.col(state)).alias(f"ends_{state}")
            for state in _QUOTE_STATE_COLUMNS
        ],
    )
    runs_df = (
        _accumulate_quote_state(runs_df, file_window.rowsBetween(*_CUMULATIVE_FRAME))
        .withColumn("starts_inside", F.lag("if_outside", 1, False).over(file_window))
        .withColumn(
            "ends", F.expr("IF(starts_inside, ends_if_inside, ends_if_outside)")
        )
        .select(
            "run",
            "starts_inside",
            (F.sum("ends").over(file_window) - F.col("ends")).alias("before"),
            F.sum("ends").over(Window.partitionBy("source_file")).alias("complete"),
        )
    )
    record_number = F.expr(
        "before + IF(starts_inside, earlier_if_inside, earlier_if_outside)"
    )
    lines_df = lookup_join(lines_df, checkpoint(runs_df), ["run"]).withColumn(
        "number", record_number
    )
    is_single_line = F.expr(
        "IF(starts_inside, whole_if_inside, whole_if_outside) OR number = complete"
    )
    skip_shuffle = is_single_line & (F.col("number") > 0)
    parts = F.sort_array(
        F.collect_list(F.struct("source_offset", "source_row", "text"))
    )
    merged_df = scratch_table(
        lines_df.where(~skip_shuffle)
        .groupBy("source_file", "number", F.when(is_single_line, F.col("source_row")))
        .agg(
            parts[0].alias("first"),
            F.array_join(parts.text, dialect.line_end).alias("record"),
        )
        .select(
            "source_file", "first.source_offset", "first.source_row", "number", "record"
        )
    )
    single_line_df = lines_df.where(skip_shuffle).selectExpr(
        *ORIGIN_COLUMNS, "number", "text AS record"
    )
    return merged_df.where("number = 0"), single_line_df.unionByName(
        merged_df.where("number > 0")
    )


def _with_quote_state(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Decode each line as `text` and track quote state within each `run` of consecutive lines.

    A run is identified by its first `source_row`. Assuming the run starts outside quotes,
    `if_outside` flags lines that end inside quotes, `whole_if_outside` flags lines that are
    complete records, and `earlier_if_outside` counts the records completed earlier in the run.
    The `if_inside` columns hold the equivalent values for a run that starts inside quotes.
    """

    def compute_quote_state(run: pa.RecordBatch) -> pa.RecordBatch:
        """Apply the `_accumulate_quote_state` logic without a window's shuffle and sort."""
        if_outside, if_inside = (
            run[state].to_numpy(zero_copy_only=False) for state in _QUOTE_STATE_COLUMNS
        )
        flipped = np.logical_xor.accumulate(if_outside & ~if_inside)
        last_reset = np.maximum.accumulate(
            np.where(if_outside == if_inside, np.arange(len(run)), -1)
        )
        columns = {name: run[name] for name in (*ORIGIN_COLUMNS, "text")}
        columns["run"] = np.full(len(run), run["source_row"][0].as_py(), np.int64)
        for state, starts_inside in zip(_QUOTE_STATE_COLUMNS, (False, True)):
            in_quotes = (
                np.where(
                    last_reset < 0, starts_inside, (if_inside != flipped)[last_reset]
                )
                != flipped
            )
            columns[state] = in_quotes
            columns[f"whole_{state}"] = ~in_quotes & ~np.append(
                starts_inside, in_quotes[:-1]
            )
            columns[f"earlier_{state}"] = (
                np.cumsum(~in_quotes, dtype=np.int32) - ~in_quotes
            )
        return pa.record_batch(columns)

    def process_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_consecutive = np.diff(batch["source_row"].to_numpy()) == 1
            for column in map(batch.column, _SPLIT_COLUMNS):
                is_consecutive &= pc.equal(column[1:], column[:-1]).to_numpy(
                    zero_copy_only=False
                )
            for start, end in pairwise(
                [0, *(np.flatnonzero(~is_consecutive) + 1), len(batch)]
            ):
                yield compute_quote_state(batch[start:end])

    text = F.col("text")
    transitions = {
        "if_outside": dialect.ends_in_quotes(text),
        "if_inside": dialect.ends_in_quotes(F.concat(F.lit('"'), text)),
    }
    lines_df = lines_df.select(
        *ORIGIN_COLUMNS, dialect.decode(F.col("line")).alias("text")
    )
    state_fields = [
        f"{state} boolean, whole_{state} boolean, earlier_{state} int"
        for state in _QUOTE_STATE_COLUMNS
    ]
    schema = ", ".join([*map(" ".join, lines_df.dtypes), "run long", *state_fields])
    return lines_df.withColumns(transitions).mapInArrow(process_runs, schema)


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over `window`.

    `if_outside` and `if_inside` indicate whether the text ends inside quotes for each starting
    state. A transition therefore preserves the state, flips it, or resets it to a fixed value.
    """
    flipped = F.expr("count_if(if_outside AND NOT if_inside)").over(window) % 2 == 1
    reset_state = F.last(
        F.expr("IF(if_outside = if_inside, if_inside != flipped, NULL)"), True
    )
    cumulative_states = {
        "if_outside": F.expr("coalesce(settled, false) != flipped"),
        "if_inside": F.expr("coalesce(settled, true) != flipped"),
    }
    df = df.withColumn("flipped", flipped).withColumn(
        "settled", reset_state.over(window)
    )
    return df.withColumns(cumulative_states).drop("flipped", "settled")


def _attach_file_headers(
    raw_headers_df: DataFrame, data_df: DataFrame, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    headers_df = raw_headers_df.groupBy("source_file").agg(
        F.min("record").alias("record")
    )
    headers_df = checkpoint(
        headers_df.select("source_file", _parse_header(F.col("record"), dialect))
    )
    joined_df = lookup_join(data_df.where("record != ''"), headers_df, ["source_file"])
    records_df = joined_df.selectExpr(
        *ORIGIN_COLUMNS, "record", "record AS skimmed", "header"
    )
    return records_df, headers_df.select("header")
