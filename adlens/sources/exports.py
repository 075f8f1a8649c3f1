"""Exported campaign CSV files, plain or zipped, as staging rows.

The input is a binary-file listing (path, modification_time, length, content),
which is what Spark's binaryFile source yields for a landing folder. Each file
is read as a stream of lines, so an archive is never unpacked whole; every line
is then parsed with Spark's own CSV parser (`from_csv`).

A zip archive cannot be split, so one file is read by one task. Jobs that use
the lines more than once write them first: parsing is then spread over the
written lines, whatever file they came from.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import parsing as P
from adlens.schema import EXPORT_HEADER, STAGING_COLUMNS, TEXT_COLUMNS
from adlens.sources.warehouse import new_run_folder, written

FIELD_COUNT = len(STAGING_COLUMNS)
EXPORT_HEADER_LINE = ",".join(EXPORT_HEADER)
ZIP_SUFFIX = ".csv.zip"
# One text field per staging column, parsed by position.
_CSV_SCHEMA = ", ".join(f"`{c}` string" for c in STAGING_COLUMNS)
# CSV dialect of the exports: comma separated, '"' quotes, a doubled quote inside quotes.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
#: Lines are handed on in batches of about this size.
PIECE_BYTES = 1 << 20


def is_zipped(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(ZIP_SUFFIX)


def _pieces(stream: io.BufferedIOBase) -> Iterator[list[bytes]]:
    while piece := stream.readlines(PIECE_BYTES):
        yield piece


def _file_pieces(content: bytes, zipped: bool) -> Iterator[list[bytes]]:
    """The lines of a plain file, or of the single CSV file in a zip archive, a piece at a time."""
    if not zipped:
        yield from _pieces(io.BytesIO(content))
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in [m for m in archive.namelist() if not m.endswith("/")][:1]:
            with archive.open(member) as stream:
                yield from _pieces(stream)


def _decoded(line: bytes) -> tuple[str, bool]:
    """The text of a line and whether it is valid UTF-8; other bytes become U+FFFD."""
    try:
        return line.decode("utf-8"), True
    except UnicodeDecodeError:
        return line.decode("utf-8", "replace"), False


def _damage(content: bytes) -> str | None:
    """What is wrong with a zip archive, None if it can be read to the end."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            bad = archive.testzip()
        return f"bad contents of {bad}" if bad else None
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
        return str(error) or type(error).__name__


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            content, zipped = content.as_py() or b"", (path or "").endswith(ZIP_SUFFIX)
            if zipped and (damage := _damage(content)):
                yield _lines([(path, None, f"unreadable archive: {damage}", False)])
                continue
            first = 0
            for piece in _file_pieces(content, zipped):
                bare = [line.removesuffix(b"\n").removesuffix(b"\r") for line in piece]
                rows = [(path, n, *_decoded(line)) for n, line in enumerate(bare, first) if line]
                first += len(piece)
                if rows:
                    yield _lines(rows)


def _lines(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.string(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["path", "line_no", "line", "valid"])


def all_lines(listing: DataFrame) -> DataFrame:
    """(path, line_no, line, valid) for every non-empty line; the header is line 0. `valid` is false for bytes that are not UTF-8.

    A damaged archive gives one invalid line without a number that says what is wrong with it.
    """
    schema = "path string, line_no int, line string, valid boolean"
    return listing.select("path", "content").mapInArrow(_read_lines, schema)


def file_lines(listing: DataFrame) -> DataFrame:
    """The lines of `all_lines` after each file's header."""
    return all_lines(listing).where("line_no > 0 OR line_no IS NULL")


def field_count(line: Column | str = "line") -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted.

    A quote that is never closed runs to the end of the line, as in the CSV parser.
    """
    unquoted = F.regexp_replace(F.col(line) if isinstance(line, str) else line, '"[^"]*("|$)', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into the staging fields; keeps path, line_no, line, valid and field count."""
    parsed = lines.select(
        "path",
        "line_no",
        "line",
        "valid",
        field_count().alias("fields"),
        F.from_csv(F.col("line"), _CSV_SCHEMA, CSV_OPTIONS).alias("r"),
    )
    return parsed


def records_to_staging(parsed: DataFrame) -> DataFrame:
    """Well-formed records (exactly 16 fields, valid UTF-8) as staging rows with their source path."""
    ok = parsed.where((F.col("fields") == FIELD_COUNT) & F.col("valid"))
    first = F.col("r.campaign_id")
    campaign_id = F.when(P.is_integer_text(first), F.trim(first).try_cast("bigint"))
    return ok.select(
        F.col("path").alias("source_path"),
        campaign_id.alias("campaign_id"),
        *[F.col(f"r.{c}").alias(c) for c in TEXT_COLUMNS],
    )


def ingest_export_files(listing: DataFrame) -> DataFrame:
    """Every well-formed record of every listed file as a staging row, with source_path."""
    return records_to_staging(parse_lines(file_lines(listing)))


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records that are no staging rows: path, line_no, line, field count and whether the line was valid UTF-8."""
    return parsed.where((F.col("fields") != FIELD_COUNT) | ~F.col("valid")).select("path", "line_no", "line", "fields", "valid")


def rejected_export_records(listing: DataFrame) -> DataFrame:
    """Records without exactly 16 fields or with undecodable bytes, in every listed file."""
    return rejected_records(parse_lines(file_lines(listing)))


def export_file_audit(listing: DataFrame) -> DataFrame:
    """Per file: zipped, record count, records without 16 fields, and repeated records.

    Records are compared field by field: well-formed ones on their parsed
    fields, malformed ones on their raw line.
    """
    parsed = parse_lines(file_lines(listing))
    key = F.when(F.col("fields") == FIELD_COUNT, F.to_json(F.col("r"))).otherwise(F.col("line"))
    per_record = parsed.groupBy("path", key.alias("_record"), (F.col("fields") != FIELD_COUNT).alias("_bad")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_file = per_record.groupBy("path").agg(
        F.sum("_copies").alias("records"),
        F.sum(F.when(F.col("_bad"), F.col("_copies")).otherwise(0)).alias("bad_records"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    files = listing.select("path")
    return files.join(per_file, "path", "left").select(
        "path",
        is_zipped().alias("zipped"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        F.coalesce(F.col("records") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("duplicate_records"),
    )


def read_csv_inferred(listing: DataFrame) -> DataFrame:
    """Load the exported files with names from the header and types inferred by Spark's CSV reader.

    The names are those of the first file by path. Currency text such as
    '$16,174.00' stays a string. Without files the usual names are used.
    """
    spark = listing.sparkSession
    lines = written(all_lines(listing), "export-lines")
    header = lines.where("line_no = 0").orderBy("path").select("line").first()
    names = next(csv.reader([header.line])) if header else EXPORT_HEADER
    fields = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    folder = new_run_folder(spark, "export-csv")
    # Every file written here starts with the header, as the reader expects.
    records = lines.where("line_no > 0").select(F.from_csv("line", fields, CSV_OPTIONS).alias("r")).select("r.*")
    dialect = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    records.write.options(**dialect).csv(folder)
    return spark.read.options(**dialect, inferSchema=True).csv(folder)
