"""Segmentation and collaborative filtering checks."""

import collections
import datetime as dt

import numpy as np
from canasta.plans import reports


def test_recommenders_without_later_purchases(spark, sf0001):
    rows = reports.evaluate_recommenders(spark, sf0001, cutoff=dt.date(2020, 1, 1)).collect()
    assert sorted(tuple(r) for r in rows) == [(m, 0, 0, None) for m in ("colaborativo", "popularidad", "reglas")]
