"""Approximate reports within their bounds, and mined rules against a
brute-force count."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from canasta.plans import reports
from tests.fixtures import write_tables


def test_approx_distinct_customers(spark, sf001):
    approx = {(r.fecha, r.store_id): r.clientes for r in reports.approx_distinct_customers_by_day(spark, sf001).collect()}
    exact = {(r.date, r.store_id): r.n for r in reports._t(spark, sf001).sizes()
             .groupBy("date", "store_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 20:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    sizes = reports._t(spark, sf001).sizes()
    values = {}
    for r in sizes.select("store_id", "units").collect():
        values.setdefault(r.store_id, []).append(r.units)
    for r in reports.approx_basket_size_quantiles(spark, sf001).collect():
        v = sorted(values[r.store_id])
        n = len(v)
        for p, q in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in v if x < q)
            hi = sum(1 for x in v if x <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_top_products(spark, sf001):
    got = reports.approx_top_products(spark, sf001).collect()
    exact = reports.top_products(spark, sf001, n=20).collect()
    assert [(r.product_id, r.unidades) for r in got] == [(r.product_id, r.unidades) for r in exact]


# Baskets made up for the test, small enough to enumerate every itemset.
BASKETS = [("t.csv", "2013-01-01", 1, c, p) for c, p in [
    (1, "1 2 3"), (2, "1 2"), (3, "1 2 3 4"), (4, "2 3"), (5, "1 3 3"), (6, "4"), (7, "1 2 4"),
    (8, ""), (9, "2 3 4"), (10, "1 2 3")]]


def brute_rules(sets, min_support, min_confidence):
    n = len(sets)
    count = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            for c in combinations(sorted(s), k):
                count[c] += 1
    rules = {}
    for items, c in count.items():
        if len(items) < 2 or c / n < min_support:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            conf = c / count[x]
            if conf >= min_confidence:
                rules[(" ".join(map(str, x)), y)] = (c / n, conf, conf / (count[(y,)] / n))
    return rules


def test_rules_match_brute_force(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), BASKETS)
    got = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift)
           for r in reports.association_rules(spark, root, 0.2, 0.5).collect()}
    sets = [set(int(x) for x in p.split()) for *_, p in BASKETS if p.split()]
    want = brute_rules(sets, 0.2, 0.5)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_category_rules_use_named_sets(spark, tmp_path):
    cats = [(1, "A"), (2, "B"), (3, "C ")]
    links = [(1, 1), (2, 2), (3, 3), (4, 3), (4, 1)]
    root = write_tables(spark, str(tmp_path), BASKETS, cats, links)
    got = {(r.antecedent, r.consequent) for r in reports.category_association_rules(spark, root, 0.3, 0.5).collect()}
    assert ("A", "B") in got and all(c in {"A", "B", "C"} for _, c in got)
