"""adlens: Spark jobs for marketing-campaign analytics.

Raw campaign exports (a staging table, exported CSV files and a change feed) are
cleaned into one typed campaign table, profiled, summarised into KPI reports,
loaded into a star schema with reporting views, and kept current from the
change feed in batch or as a stream. Every job is a DataFrame plan, so Spark
decides partitioning, shuffles and join strategies.
"""

__version__ = "0.1.0"
