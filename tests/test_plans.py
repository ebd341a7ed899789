"""Physical plans keep the work on the JVM, prune columns at the scan and
never fall back to pairing every row with every other."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.plans import commerce, programs, reports, warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.top_customers_by_avg_order, reports.declining_spend_customers, reports.customer_category_spend,
    reports.top_products_by_variant, warehouse.line_list_price_asof, commerce.monthly_revenue_by_category,
    commerce.basket_product_pairs, commerce.running_customer_spend, programs.extract_works,
])
def test_no_row_udfs_or_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.top_products_by_variant(spark, sf001))
    line_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "order_item_id" in line]
    assert line_scans and all("price" not in line and "order_id:" not in line for line in line_scans)


def test_price_lookup_needs_no_window_over_lines(spark, sf001):
    plan = _plan(warehouse.line_list_price_asof(spark, sf001))
    assert "Window" not in plan
    # only the small period table is clustered by variant; the lines are not
    assert plan.count("Exchange hashpartitioning(variant_id") <= 1
