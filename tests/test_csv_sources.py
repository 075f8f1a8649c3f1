"""CSV readers and writers round-trip campaign rows."""

from __future__ import annotations

import os
import tempfile

from adlens.operators import cleaning as C
from adlens.sources import csv as CSV
from tests.rows import staging, staging_row


def test_staging_csv_round_trip_keeps_text_exactly(spark):
    rows = [
        staging_row(1, company='Say "Hi", Ltd', duration="30 Days "),
        staging_row(2, company=" Leading blank", campaign_date="15/03/2021"),
        staging_row(3, company=None, roi="bad"),
    ]
    df = staging(spark, rows)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "staging")
    CSV.write_csv(df, path)
    back = CSV.read_staging_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_notebook_export_reads_back_with_types(spark):
    df = C.notebook_clean(staging(spark, [staging_row(1), staging_row(2, clicks="23", impressions="160")]))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    CSV.write_csv(df, path)
    inferred = CSV.read_csv_inferred(spark, path)
    assert inferred.columns == df.columns
    got = {r["campaign_id"]: (str(r["campaign_date"]), float(r["ctr"])) for r in inferred.collect()}
    assert got == {1: ("2021-03-15", 10.0), 2: ("2021-03-15", 14.38)}
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(df.columns)
