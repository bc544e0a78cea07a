"""Physical plans: filters and column pruning reach the scan, top-k avoids
a full sort, and the reports run without Python evaluation."""

import math
import re

import pytest
from canasta.plans import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_filter_reaches_parquet_scan(spark, sf001):
    p = plan(reports.kpis(spark, sf001, stores=[102, 103]))
    assert "PushedFilters: [In(store_id, [102,103])]" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.daily_transactions(spark, sf001))
    scans = [line for line in p.splitlines() if "basket_lines.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:", 1)[1]
        assert "source_file" not in schema and "delivered_at" not in schema


def test_top_k_without_full_sort(spark, sf001):
    p = plan(reports.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize("name", ["kpis", "top_products", "category_totals", "customer_features",
                                  "feature_correlation", "box_units_by_category", "moving_average_7d",
                                  "data_quality_report", "product_pair_counts", "read_items_json"])
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(reports, name)(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in p


def test_customer_features_deal_units_before_pairs_are_kept(spark, sf001):
    # Pairs of customer and product hardly repeat within a file: kept there, they fill a task's memory.
    p = plan(reports.customer_features(spark, sf001))
    assert "REPARTITION_BY_NUM" in p


def test_category_suggestions_leave_baskets_in_place(spark, sf001):
    # What is written on the way are counts of products, not the units of every basket.
    written = [set(spark.read.parquet(f).columns) for f in reports.suggest_categories(spark, sf001).inputFiles()
               if "basket_lines" not in f and "categor" not in f.rsplit("/", 1)[-1]]
    assert written and all("transaction_id" not in columns for columns in written)
