"""Inputs shared by the jobs: the raw tables and the clean table derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.cleaning import clean_campaigns
from adlens.operators.star import Star, build_star_schema
from adlens.sources import tables
from adlens.sources.warehouse import written


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_staging(spark, data_dir)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_deliveries(spark, data_dir)


def export_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_export_listing(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean campaign table, derived from staging within the same plan."""
    return clean_campaigns(staging(spark, data_dir))


def clean_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written to a run folder, for jobs that read it several times."""
    return written(clean(spark, data_dir), "clean")


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema derived from the clean table (not written)."""
    return build_star_schema(clean_once(spark, data_dir))
