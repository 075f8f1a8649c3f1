"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from adlens.operators import cleaning as C
from adlens.operators import statistics
from adlens.operators import windows as W
from adlens.plans import exports, quality, reports
from adlens.sources.warehouse import written


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_campaigns_is_a_top_k_not_a_full_sort(spark, sf0001):
    plan = _plan(reports.top_campaigns(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_dedup_trims_repeated_ids_before_the_shuffle(spark, sf0001):
    from adlens.plans import inputs

    plan = _plan(C.clean_campaigns(inputs.staging(spark, sf0001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_per_channel_trims_before_the_shuffle(spark, sf0001):
    from adlens.plans import inputs

    plan = _plan(W.top_campaign_per_channel(inputs.clean(spark, sf0001)))
    assert plan.count("WindowGroupLimit") >= 2


def test_reports_aggregate_with_hash_partials(spark, sf0001):
    plan = _plan(reports.channel_performance(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_key_check_reads_only_the_key_column(spark, sf0001):
    plan = _plan(quality.key_violations(spark, sf0001))
    assert "ReadSchema: struct<campaign_id:bigint>" in plan


def test_python_only_reads_lines_of_exported_files(spark, sf0001):
    assert "MapInArrow" in _plan(exports.export_file_audit(spark, sf0001))
    assert "Python" not in _plan(reports.overall_kpis(spark, sf0001))
    assert "Python" not in _plan(quality.domain_violations(spark, sf0001))


def test_exact_copies_are_counted_by_digest(spark, sf0001):
    exchanges = [x for x in _plan(quality.duplicate_row_count(spark, sf0001)).split("\n\n") if "Exchange" in x.split("\n")[0]]
    assert exchanges and not any("company" in x for x in exchanges)


def test_quality_report_looks_for_the_row_of_each_id_once(spark, sf0001):
    assert _plan(quality.data_quality_report(spark, sf0001)).split("(1) ")[0].count("Window (") == 1


def test_linear_model_is_fitted_to_written_rows(spark, sf0001, monkeypatch):
    kept = []
    monkeypatch.setattr(statistics, "written", lambda df, purpose: kept.append(written(df, purpose)) or kept[-1])
    assert reports.roi_linear_model(spark, sf0001).count() == 6
    assert len(kept) == 1 and "Window" not in _plan(kept[0])
