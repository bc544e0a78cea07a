"""Properties that hold for any input, on generated store lines (made up
for the test, with dirty tokens and dates among them)."""

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canasta.plans import reports
from canasta.sources import store_files
from tests.fixtures import CATEGORIES, LINKS, write_tables

_counter = itertools.count()

token = st.one_of(st.sampled_from(["1", "3", "7", "20", "99", "x", "3.0", " "]),
                  st.integers(1, 30).map(str))
line = st.tuples(
    st.sampled_from(["102_Tran.csv", "103_Tran.csv"]),
    st.sampled_from(["2013-01-01", "2013-01-02", "2013-01-09", "2013-02-28", "2013-12-30", "2013-02-30", " 2013-01-05"]),
    st.sampled_from([102, 103, 107]),
    st.integers(1, 6),
    st.lists(token, max_size=6).map(" ".join),
)


def build(spark, tmp_path_factory, lines):
    root = str(tmp_path_factory.mktemp(f"prop{next(_counter)}"))
    return write_tables(spark, root, lines, CATEGORIES, LINKS)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=25))
def test_totals_agree(spark, tmp_path_factory, lines):
    root = build(spark, tmp_path_factory, lines)
    k = reports.kpis(spark, root).collect()[0]
    for grain in ("dia", "semana", "mes"):
        for metric, total in (("transacciones", k.total_transacciones), ("unidades", k.total_unidades)):
            s = reports.time_series(spark, root, grain, metric).agg(F.sum("valor")).collect()[0][0]
            assert (s or 0) == total
    per_store = reports.kpis_by_store(spark, root).agg(
        F.sum("total_transacciones"), F.sum("total_unidades")).collect()[0]
    assert ((per_store[0] or 0), (per_store[1] or 0)) == (k.total_transacciones, k.total_unidades)
    share = reports.category_share(spark, root).collect()
    if share:
        assert sum(r.share for r in share) == pytest.approx(1.0)
    for r in reports.box_transactions_by_store(spark, root).collect():
        assert r["min"] <= r.q1 <= r.median <= r.q3 <= r["max"]
    for r in reports.box_units_by_category(spark, root).collect():
        assert r["min"] <= r.q1 <= r.median <= r.q3 <= r["max"]


def test_repartitioning_changes_no_id_or_sample(spark, sf001):
    path = f"{sf001}/basket_lines.parquet"
    lines = store_files.read_basket_lines(spark, path)
    a = store_files.baskets_from_lines(lines.repartition(3))
    b = store_files.baskets_from_lines(lines.repartition(11, "customer_id"))
    assert sorted(r[0] for r in a.select("transaction_id").collect()) == \
        sorted(r[0] for r in b.select("transaction_id").collect())
    s1 = [r.customer_id for r in reports.sample_customers(spark, sf001, n=50).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        s2 = [r.customer_id for r in reports.sample_customers(spark, sf001, n=50).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(s1) == sorted(s2)
