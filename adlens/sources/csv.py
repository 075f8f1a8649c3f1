"""CSV files on storage: staging loads with the declared schema, inferred loads, and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import STAGING_SCHEMA

# Dialect of the campaign CSV files: comma separated, '"' quotes, a doubled quote inside quotes.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"'}


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read campaign CSV files by position into the 16 staging columns, skipping each header line.

    Every field but the id stays text; an id that is not a whole number becomes NULL.
    Zip archives are not CSV text: read those with `sources.exports`.
    """
    return (
        spark.read.schema(STAGING_SCHEMA)
        .options(header=True, mode="PERMISSIVE", **CSV_DIALECT)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, null_values: str | None = None) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from the values.

    Currency text such as '$16,174.00' stays a string. `null_values` adds a text
    that reads as NULL (for example 'NA').
    """
    reader = spark.read.options(header=True, inferSchema=True, **CSV_DIALECT)
    if null_values is not None:
        reader = reader.option("nullValue", null_values)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with one header line and no index column, dates as yyyy-MM-dd.

    Text is written exactly, surrounding blanks included.
    """
    (
        df.write.mode("errorifexists")
        .options(
            header=True,
            dateFormat="yyyy-MM-dd",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_DIALECT,
        )
        .csv(path)
    )
