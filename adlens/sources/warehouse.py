"""Where jobs keep state: published tables, streaming checkpoints, lineage cuts.

All locations derive from the session: `spark.checkpoint.dir` (the cluster's
shared checkpoint folder) for checkpoints and stream state, and
`spark.sql.warehouse.dir` for published tables. When the checkpoint folder is
not configured, a folder inside the warehouse is used, which is shared storage
on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, else one inside the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        root = _join(warehouse_root(spark), "_checkpoints")
    ensure_checkpoint_dir(spark, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make sure DataFrame.checkpoint() has a folder: the session's, else `root`."""
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root or checkpoint_root(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder and cut its lineage.

    Used where a plan must see one fixed copy of its input (partition numbers,
    generated row ids) even if tasks are retried after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return _join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet in a new folder under the checkpoint root and read it back.

    Unlike a checkpoint the files let later steps read single columns, and tell
    Spark the true size when it picks a join.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: One row per published table and run: name, run, path of its data, source and at. Published names are views
#: that show their latest run, so a single new file here switches all tables of a run.
PUBLICATIONS = "adlens_publications"
_PUBLICATIONS_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in ("name", "run", "path", "source")], T.StructField("at", T.TimestampType())])


def _publications(spark: SparkSession) -> DataFrame:
    if not spark.catalog.tableExists(PUBLICATIONS):
        path = _join(warehouse_root(spark), "adlens", "publications")
        spark.createDataFrame([], _PUBLICATIONS_SCHEMA).write.mode("append").parquet(path)
        spark.catalog.createTable(PUBLICATIONS, path=path, source="parquet", schema=_PUBLICATIONS_SCHEMA)
    return spark.table(PUBLICATIONS)


def _show_latest_run(spark: SparkSession, name: str, folder: str, columns: list[str]) -> bool:
    """Make `name` a view of the latest published run in `folder`; returns whether the name is new."""
    found = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if found == "MANAGED":
        raise ValueError(f"table {name} exists and was not published by a refresh; not replacing it")
    if found == "EXTERNAL":  # its data folder stays in place
        spark.sql(f"DROP TABLE {name}")
    latest = f"SELECT max_by(run, at) FROM {PUBLICATIONS} WHERE name = '{name}'"
    shown = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {shown} FROM parquet.`{folder}` WHERE run = ({latest})")
    return found is None


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], source: str | None = None) -> dict[str, DataFrame]:
    """Write several tables and publish them together; returns the written tables.

    Every table is first written in full to a new folder of this run. Then one
    file with a row per table is added to the list of publications, from which
    the names learn the run to show: a query sees all tables of one run, never
    some of an earlier one. `source` notes what the tables were made from. Earlier
    runs' folders are left for the retention policy of the warehouse. A session
    that has read the names before notices new runs after `REFRESH TABLE
    adlens_publications`.
    """
    listed = _publications(spark)
    run = f"r{uuid.uuid4().hex}"
    # Tables of other columns get another folder, since all runs in a folder are read with one schema.
    folders = {n: _join(warehouse_root(spark), "adlens", n, hashlib.md5(df.schema.json().encode()).hexdigest()[:12]) for n, df in tables.items()}
    paths = {name: f"{folder}/run={run}" for name, folder in folders.items()}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(paths[name])
    fresh = []
    try:
        for name, df in tables.items():
            if _show_latest_run(spark, name, folders[name], df.columns):
                fresh.append(name)
        _publish(listed, [(name, run, paths[name], source) for name in tables])
    except Exception:
        for name in fresh:
            spark.sql(f"DROP VIEW IF EXISTS {name}")
        raise
    return {name: spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()}


def _publish(listed: DataFrame, rows: list[tuple]) -> None:
    """Add one file of publications."""
    spark = listed.sparkSession
    added = spark.createDataFrame(rows, T.StructType(_PUBLICATIONS_SCHEMA.fields[:-1])).withColumn("at", F.current_timestamp())
    added.coalesce(1).write.insertInto(PUBLICATIONS)
    spark.catalog.refreshTable(PUBLICATIONS)


def published_together(spark: SparkSession, names: list[str]) -> tuple[dict[str, DataFrame], str | None] | None:
    """The tables published under `names` and their source, or None unless one run published them all."""
    latest = _publications(spark).where(F.col("name").isin(names)).groupBy("name").agg(F.max_by(F.struct("run", "path", "source"), "at").alias("p"))
    found = {r["name"]: r["p"] for r in latest.collect()}
    if set(found) != set(names) or len({p["run"] for p in found.values()}) != 1:
        return None
    return {name: spark.read.parquet(p["path"]) for name, p in found.items()}, found[names[0]]["source"]


def show_published(spark: SparkSession, names: list[str]) -> None:
    """Make the published `names` show their latest run in this session's catalog, which may not know them yet.

    Publications outlive the catalog: another one over the same warehouse lists
    them without having the names.
    """
    latest = _publications(spark).where(F.col("name").isin(names)).groupBy("name").agg(F.max_by("path", "at").alias("path"))
    for name, path in latest.collect():
        _show_latest_run(spark, name, path.rsplit("/", 1)[0], spark.read.parquet(path).columns)


def replace_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write one table and publish it under `name`, replacing an earlier version."""
    return replace_tables(spark, {name: df})[name]


def append_new(spark: SparkSession, name: str, rows: DataFrame, source: str) -> None:
    """Append to the table `name` the rows whose `source` it does not hold yet, creating it where it is missing."""
    if not spark.catalog.tableExists(name):
        path = _join(warehouse_root(spark), "adlens", name, f"since={uuid.uuid4().hex}")
        spark.createDataFrame([], rows.schema).write.parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)
    known = written(spark.table(name).select(source).distinct(), "known-sources")
    rows.join(known, source, "left_anti").select(rows.columns).write.insertInto(name)
