"""Streaming readers for arriving change records and exported-file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adlens.sources.tables import DELIVERY_SCHEMA, LISTING_SCHEMA


def _parquet_stream(
    spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None, max_files: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def delivery_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Change records from parquet files arriving in `folder` (optionally only files matching `file_glob`)."""
    return _parquet_stream(spark, folder, DELIVERY_SCHEMA, file_glob, max_files_per_trigger)


def listing_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exported-file listings (path, modification_time, length, content) arriving as parquet in `folder`."""
    return _parquet_stream(spark, folder, LISTING_SCHEMA, file_glob, max_files_per_trigger)


def export_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Exported CSV files (plain or zipped) arriving in a landing folder, via the binaryFile source."""
    binary_file = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(binary_file)
        .option("pathGlobFilter", "*.csv*")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).withColumnRenamed("modificationTime", "modification_time")
