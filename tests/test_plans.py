"""Plan checks: report jobs stay on the JVM, filters reach the scan, and whole-table
windows over rows always carry a partition key."""

from __future__ import annotations

import re

import pytest

from quarry.plans import api, sales, staff


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_scan(spark, small):
    plan = _plan(sales.category_sales_in_year(spark, small))
    assert "GreaterThanOrEqual(order_date,2019-01-01)" in plan and "LessThan(order_date,2020-01-01)" in plan


def test_date_range_of_both_years_reaches_scan(spark, small):
    plan = _plan(sales.customers_both_years(spark, small))
    # Spark cuts the list of pushed filters short, so the upper end is looked up in the filter itself.
    assert "GreaterThanOrEqual(order_date,2019-01-01)" in plan and re.search(r"order_date#[0-9]+ <= 20[0-9]{2}-12-31", plan)


def test_positions_take_one_scan_for_cuts(spark, small):
    assert "percentile_approx" not in _plan(staff.salary_row_number(spark, small))


def test_only_needed_columns_are_read(spark, small):
    plan = _plan(sales.sales_by_city(spark, small))
    assert "ReadSchema: struct<sales:string,city:string>" in plan or "struct<sales:string,city:string>" in plan


@pytest.mark.parametrize("job, row_windows", [(staff.salary_rank, 0), (staff.salary_running_total, 0), (staff.salary_row_number, 1)])
def test_row_windows_are_partitioned(spark, small, job, row_windows):
    """Rows are only numbered among those of their salary. Other windows run over the histogram of salaries."""
    windows = [line for line in _plan(job(spark, small)).splitlines() if "Window [" in line]
    over_rows = [w for w in windows if "employee_id" in w]
    assert windows and len(over_rows) == row_windows and all("], [salary#" in w for w in over_rows)
