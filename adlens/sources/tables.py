"""Read the raw input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schema import STAGING_SCHEMA, TEXT_COLUMNS

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in `data_dir`: a parquet file or folder named '<name>.parquet'."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one parquet table; columns are pruned and filters pushed down by Catalyst.

    A known schema skips the job that would otherwise read file footers to infer it.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw campaign staging table: campaign_id plus 15 text columns."""
    return read_table(spark, data_dir, "campaign_staging", STAGING_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of campaign upserts and deletes."""
    return read_table(spark, data_dir, "campaign_deliveries", DELIVERY_SCHEMA)


def read_export_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported CSV files as a binary-file listing: path, modification_time, length, content."""
    return read_table(spark, data_dir, "export_files", LISTING_SCHEMA)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List exported CSV files (plain or zipped) in a folder with Spark's binaryFile source.

    Returns the same columns as the export listing table.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv*")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return df.withColumnRenamed("modificationTime", "modification_time")


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the table's files (path, length and time), which changes whenever the table does. Contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{count}:{total}"
