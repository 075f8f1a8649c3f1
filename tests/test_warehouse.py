"""Star schema, refresh and report reconciliation."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from adlens.operators import cleaning as C
from adlens.operators import star as ST
from adlens.plans import quality, warehouse
from adlens.plans import inputs
from adlens.sources import warehouse as tables
from tests.rows import deliveries, delivery_row, staging, staging_row


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_rerun_gives_identical_tables(spark, sf0001):
    first = {r["table_name"]: r["row_count"] for r in warehouse.refresh_warehouse(spark, sf0001).collect()}
    snapshot = {n: _rows(spark.table(n)) for n in first}
    second = {r["table_name"]: r["row_count"] for r in warehouse.refresh_warehouse(spark, sf0001).collect()}
    assert first == second
    for n in first:
        assert _rows(spark.table(n)) == snapshot[n], n
    for view in ST.VIEWS:
        assert spark.table(view).count() >= 0
    assert first["fact_campaign_performance"] <= first["campaign_clean"]


def test_orphan_keys_found_when_dimension_rows_are_missing(spark, sf0001):
    star = inputs.star(spark, sf0001)
    assert star.fact_campaign_performance.count() > 0
    assert ST.orphan_keys(star).count() == 0
    fact = star.fact_campaign_performance
    lost_company = fact.select("company_id").first()[0]
    lost_date = fact.where("date_id IS NOT NULL").select("date_id").first()[0]
    damaged = ST.Star(
        dim_company=star.dim_company.where(f"company_id <> {lost_company}"),
        dim_channel=star.dim_channel,
        dim_campaign_type=star.dim_campaign_type,
        dim_location=star.dim_location,
        dim_date=star.dim_date.where(f"date_id <> DATE '{lost_date}'"),
        fact_campaign_performance=fact,
    )
    found = {(r["foreign_key"], r["key_value"]): r["row_count"] for r in ST.orphan_keys(damaged).collect()}
    assert set(found) == {("company_id", str(lost_company)), ("date_id", str(lost_date))}
    assert found[("company_id", str(lost_company))] == fact.where(f"company_id = {lost_company}").count()


def test_quality_report_and_reconciliation(spark, sf0001):
    report = {r["check_name"]: r["value"] for r in quality.data_quality_report(spark, sf0001).collect()}
    assert report["clean_rows"] + report["rejected_rows"] == report["staging_rows"]
    assert report["fact_rows"] + report["lost_to_null_names"] == report["clean_rows"]
    assert report["fact_rows"] == inputs.star(spark, sf0001).fact_campaign_performance.count()
    checks = quality.kpi_reconciliation(spark, sf0001).collect()
    assert len(checks) == 5 and all(r["passed"] for r in checks)


def test_dimension_keys_are_gap_free_in_name_order(spark, sf0001):
    dim = warehouse.dim_company(spark, sf0001).collect()
    keys = sorted(r["company_id"] for r in dim)
    assert keys == list(range(1, len(dim) + 1))
    names = [r["company_name"] for r in sorted(dim, key=lambda r: r["company_id"])]
    non_null = [n for n in names if n is not None]
    assert non_null == sorted(non_null, key=lambda s: [ord(ch) for ch in s])
    assert names[-1] is None or None not in names


def test_tables_are_switched_all_at_once(spark, monkeypatch):
    names = ["published_one", "published_two", "published_three"]
    both = lambda: [tuple(r) for r in spark.sql("SELECT (SELECT count(*) FROM published_one), (SELECT count(*) FROM published_two)").collect()][0]
    tables.replace_tables(spark, {n: spark.range(3) for n in names[:2]})
    assert both() == (3, 3)
    publish, seen = tables._publish, []

    def failing(listed, rows):
        seen.append(both())
        raise RuntimeError("storage lost")

    monkeypatch.setattr(tables, "_publish", failing)
    with pytest.raises(RuntimeError, match="storage lost"):
        tables.replace_tables(spark, {n: spark.range(5) for n in reversed(names)})
    assert seen == [(3, 3)] and both() == (3, 3)
    assert not spark.catalog.tableExists("published_three")
    monkeypatch.setattr(tables, "_publish", lambda listed, rows: (seen.append(both()), publish(listed, rows), seen.append(both())))
    tables.replace_tables(spark, {n: spark.range(5) for n in reversed(names)}, source="test")
    assert seen[1:] == [(3, 3), (5, 5)]
    assert tables.published_together(spark, names)[1] == "test"
    tables.replace_tables(spark, {"published_one": spark.range(4).selectExpr("id AS other")})
    assert spark.table("published_one").columns == ["other"] and both() == (4, 5)
    assert tables.published_together(spark, names) is None


def test_star_follows_its_staging_table(spark, tmp_path):
    def stage(*rows):
        staging(spark, list(rows)).write.mode("append").parquet(str(tmp_path / "campaign_staging.parquet"))

    stage(staging_row(1, company="Beta"), staging_row(2, company="Delta"))
    deliveries(spark, [delivery_row(1, 1, "2023-01-02", "U", 3, company="Alpha")]).write.parquet(str(tmp_path / "campaign_deliveries.parquet"))
    ids = lambda: {r["company_name"]: r["company_id"] for r in spark.table("dim_company").collect()}
    assert [r["campaign_id"] for r in warehouse.vw_top_campaigns(spark, str(tmp_path)).collect()] == [1, 2]
    run = lambda: tables.published_together(spark, ["dim_company"])[0]["dim_company"].inputFiles()
    built = run()
    assert warehouse.orphan_keys(spark, str(tmp_path)).count() == 0 and run() == built
    assert warehouse.update_star_schema(spark, str(tmp_path)).count() == 3 and ids() == {"Beta": 1, "Delta": 2, "Alpha": 3}
    stage(staging_row(4, company="Aaron"))
    assert warehouse.update_star_schema(spark, str(tmp_path)).count() == 4 and ids() == {"Beta": 1, "Delta": 2, "Alpha": 3, "Aaron": 4}
    assert warehouse.vw_top_campaigns(spark, str(tmp_path)).count() == 3 and ids() == {"Aaron": 1, "Beta": 2, "Delta": 3}
    with pytest.raises(AnalysisException):
        warehouse.orphan_keys(spark, str(tmp_path / "missing"))


def test_another_session_reads_the_views_as_the_tables_are(spark, sf0001):
    counts = {r["view_name"]: r["row_count"] for r in warehouse.publish_views(spark, sf0001).collect()}
    other = spark.newSession()
    assert counts == {v: other.table(v).count() for v in ST.VIEWS} and len(counts) == 3
    warehouse.write_star(spark, C.clean_campaigns(staging(spark, [staging_row(1), staging_row(2, company=None)])))
    other.catalog.refreshTable(tables.PUBLICATIONS)
    assert [r["campaign_id"] for r in other.table("vw_top_campaigns").collect()] == [1]
    assert spark.table("star_load_report").first()["lost_to_null_names"] == 1


def test_views_are_stored_in_a_catalog_without_the_star_tables(spark, sf0001):
    counts = _rows(warehouse.publish_views(spark, sf0001))
    for view in [*ST.VIEWS, *ST.Star.__dataclass_fields__]:
        spark.sql(f"DROP VIEW {view}")
    spark.sql(f"DROP TABLE {tables.PUBLICATIONS}")
    assert _rows(warehouse.publish_views(spark, sf0001)) == counts


def test_updated_star_keeps_keys(spark):
    clean = lambda rows: C.clean_campaigns(staging(spark, rows))
    before = ST.build_star_schema(clean([staging_row(1, company="Beta"), staging_row(2, company="Delta"), staging_row(3, company="Gone")]))
    campaigns = clean([
        staging_row(1, company="Beta"),
        staging_row(2, company="Alpha", campaign_date="2022-01-01"),
        staging_row(4, company="Cesar", channel_used=None),
        staging_row(5, company=None),
    ])
    after = ST.updated_star(before, campaigns)
    companies = {r["company_name"]: r["company_id"] for r in after.dim_company.collect()}
    assert companies == {"Beta": 1, "Delta": 2, "Gone": 3, "Alpha": 4, "Cesar": 5, None: 6}
    assert {r["campaign_id"]: r["company_id"] for r in after.fact_campaign_performance.collect()} == {1: 1, 2: 4}
    assert after.dim_date.count() == 2
    again = ST.updated_star(after, campaigns)
    for name, table in after.tables().items():
        assert _rows(again.tables()[name]) == _rows(table), name

