"""Exact answers on the nine-basket fixture, worked out by hand."""

import datetime as dt

import pytest

from canasta.plans import reports
from tests.fixtures import NINE_BASKETS, write_tables


@pytest.fixture(scope="module")
def nine(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("nine")), NINE_BASKETS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpis_all_stores(spark, nine):
    assert rows(reports.kpis(spark, nine)) == [(21, 9, 3, 5, 2, 2.3)]


def test_kpis_one_store_rounds_half_even(spark, nine):
    assert rows(reports.kpis(spark, nine, stores=[103])) == [(11, 4, 3, 3, 1, 2.8)]


def test_kpis_unknown_store_gives_zeros(spark, nine):
    assert rows(reports.kpis(spark, nine, stores=[999])) == [(0, 0, 0, 0, 0, 0.0)]


def test_top_products(spark, nine):
    got = rows(reports.top_products(spark, nine))
    assert [(r[1], r[4]) for r in got] == [(3, 12), (1, 5), (20, 2), (7, 1), (99, 1)]
    assert got[0][2] == "JUGOS / VERDURAS RAIZ,TUBERCULO Y BULBOS"
    assert got[0][3] == "Prod. 3 (JUGOS / VERDURAS RAIZ,TUBERCULO Y BULBOS)"
    assert got[3][2] == "SIN CATEGORIA"


def test_unmapped_products(spark, nine):
    assert rows(reports.unmapped_products(spark, nine)) == [(99, 1)]


def test_category_totals(spark, nine):
    got = sorted(rows(reports.category_totals(spark, nine)))
    assert got == [("JUGOS", 12, 7), ("QUESO", 7, 5), ("SIN CATEGORIA", 2, 2),
                   ("VERDURAS RAIZ,TUBERCULO Y BULBOS", 12, 7)]


def test_category_coverage(spark, nine):
    assert rows(reports.category_coverage(spark, nine)) == [(2, 9.5)]


def test_daily_and_weekly(spark, nine):
    d = dt.date
    assert sorted(rows(reports.daily_transactions(spark, nine))) == [
        (d(2013, 1, 1), 3), (d(2013, 1, 2), 1), (d(2013, 1, 6), 1), (d(2013, 1, 7), 3), (d(2013, 2, 1), 1)]
    assert sorted(rows(reports.time_series_weekly_transactions(spark, nine))) == [
        (d(2012, 12, 31), 5), (d(2013, 1, 7), 3), (d(2013, 1, 28), 1)]


def test_moving_average(spark, nine):
    got = {r[0]: r[2] for r in rows(reports.moving_average_7d(spark, nine))}
    assert got[dt.date(2013, 1, 6)] is None
    assert got[dt.date(2013, 1, 7)] == pytest.approx(8 / 7)
    assert got[dt.date(2013, 2, 1)] == pytest.approx(1 / 7)


def test_box_statistics(spark, nine):
    cats = {r[0]: r[1:] for r in rows(reports.box_units_by_category(spark, nine))}
    assert cats["JUGOS"] == (1.0, 1.0, 1.0, 1.5, 2.0)
    stores = {r[0]: r[1:] for r in rows(reports.box_transactions_by_store(spark, nine))}
    assert stores[102] == (1.0, 1.5, 2.0, 2.0, 2.0)


def test_customer_features(spark, nine):
    got = {r[0]: r[1:] for r in rows(reports.customer_features(spark, nine))}
    assert got[1] == (3, 6, 3, 3, 2, 2.0)
    assert got[2][:5] == (3, 11, 5, 3, 2) and got[2][5] == pytest.approx(11 / 3)
    assert got[3] == (1, 0, 0, 0, 1, 0.0)
    assert got[4] == (2, 4, 2, 3, 1, 2.0)


def test_correlation_and_trend(spark, nine):
    r = {(a, b): v for a, b, v in rows(reports.feature_correlation(spark, nine))}
    assert r[("frecuencia", "volumen_total")] == pytest.approx(0.894468, abs=1e-6)
    assert r[("frecuencia", "frecuencia")] == pytest.approx(1.0)
    trend = {(x, y): (s, i) for x, y, s, i, _, _ in rows(reports.ols_trend(spark, nine))}
    slope, intercept = trend[("frecuencia", "volumen_total")]
    assert slope == pytest.approx(4.272727, abs=1e-6)
    assert intercept == pytest.approx(-4.363636, abs=1e-6)


def test_visits_and_cross_store(spark, nine):
    assert reports.customer_day_visits(spark, nine).count() == 6
    assert sorted(rows(reports.cross_store_customers(spark, nine))) == [(1, 2), (2, 2)]
    assert rows(reports.store_customer_overlap(spark, nine)) == [(102, 103, 2)]


def test_association_rule(spark, nine):
    rules = {(a, c): (s, conf, lift) for a, c, s, conf, lift in
             rows(reports.association_rules(spark, nine, min_support=0.2, min_confidence=0.5))}
    s, conf, lift = rules[("20", 1)]
    assert (s, conf, lift) == (pytest.approx(0.25), pytest.approx(1.0), pytest.approx(1.6))


def test_category_share_sums_to_one(spark, nine):
    got = rows(reports.category_share(spark, nine))
    assert sum(r[3] for r in got) == pytest.approx(1.0)
    assert all(r[1] != "OTRAS" for r in got)


def test_basket_quantities(spark, nine):
    got = {(p, q): b for p, q, b in rows(reports.basket_quantities(spark, nine))}
    assert got[(3, 5)] == 1 and got[(3, 2)] == 1 and got[(3, 1)] == 5


def test_counting_after_the_category_join(spark, nine):
    # Product 3 has two bridge rows and product 20 a duplicated one.
    assert rows(reports.kpis(spark, nine, count_after_join=True))[0][0] == 35
    got = rows(reports.top_products(spark, nine, count_after_join=True))
    assert [(r[1], r[4]) for r in got] == [(3, 24), (1, 5), (20, 4), (7, 1), (99, 1)]
