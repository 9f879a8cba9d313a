"""Plan checks: analytics stay in the JVM, scans are pruned, filters reach the scan."""

import datetime as dt

from pricelens.plans import catalog, cells
from pricelens.operators.reshape import filter_scope
from pricelens.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_have_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (cells.price_index_job, cells.trend_fit_job, cells.moving_average_job, cells.region_correlation_job,
                cells.national_top_movers_job, cells.rollup_regions_job):
        plan = _plan(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scope_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = filter_scope(read_table(spark, f"{data_dir}/sf0.001", "price_cells"), dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    plan = _plan(df)
    assert "StringContains(period_label,2023)" in plan


def test_column_pruning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = _plan(cells.price_index_job(spark, root))
    label_scans = [line for line in plan.split("\n") if "ReadSchema: struct<period_label:string>" in line]
    assert label_scans
    plan = _plan(catalog.popular_provinces_job(spark, root))
    assert "ReadSchema: struct<provinsi:string>" in plan
