"""Jobs over the exported CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import inputs
from adlens.sources import exports as X
from adlens.sources.warehouse import append_new, written

INGESTED_TABLE = "campaign_staging_exports"
REJECTED_RECORDS_TABLE = "export_rejected_records"


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging rows in all exported files of `data_dir`, which also join those of earlier deliveries in a table.

    Records that are malformed or cannot be decoded are kept in a table of their
    own. A file whose path a table has already is not added to it again.
    """
    return append_exports(spark, inputs.export_listing(spark, data_dir))


def append_exports(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Append the records of newly listed files to the staging and rejects tables; returns the rows of all listed files."""
    parsed = X.parse_lines(written(X.file_lines(listing), "export-lines"))
    append_new(spark, REJECTED_RECORDS_TABLE, X.rejected_records(parsed), "path")
    rows = X.records_to_staging(parsed)
    append_new(spark, INGESTED_TABLE, rows, "source_path")
    return rows


def ingest_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported files with names from the header and types inferred by Spark's CSV reader."""
    return X.read_csv_inferred(inputs.export_listing(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: zipped, record count, records without 16 fields, and repeated records."""
    return X.export_file_audit(inputs.export_listing(spark, data_dir))
