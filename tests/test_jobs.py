"""Write jobs: stable basket ids, quarantine, catalogue cleaning and the
result document round trip."""

import datetime as dt
import io
import os
import zipfile

import pytest

from canasta.plans import reports
from canasta.sources import  store_files
from tests.fixtures import NINE_BASKETS, write_tables

# Lines made up for the test, with each kind of defect the loader rejects.
DIRTY = NINE_BASKETS + [
    ("102_Tran.csv", " 2013-01-03 ", 102, 9, "5"),
    ("102_Tran.csv", "2013/01/03", 102, 9, "5"),
    ("102_Tran.csv", "2013-02-30", 102, 9, "5"),
    ("102_Tran.csv", None, 102, 9, "5"),
    ("102_Tran.csv", "2013-01-03", None, 9, "5"),
    ("102_Tran.csv", "2013-01-03", 102, None, "5"),
    ("102_Tran.csv", "2013-01-03", 102, 9, None),
    ("102_Tran.csv", "2013-01-03", 102, 9, "1e2 3.0 NaN 12a 4\t5"),
]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("dirty")), DIRTY)


def test_basket_ids_do_not_depend_on_read_partitioning(spark, dirty):
    path = os.path.join(dirty, "basket_lines.parquet")
    lines = store_files.read_basket_lines(spark, path)
    one = sorted(r.transaction_id for r in store_files.baskets_from_lines(lines.coalesce(1)).collect())
    many = sorted(r.transaction_id for r in store_files.baskets_from_lines(lines.repartition(7)).collect())
    assert one == many


def archive(*lines):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as made:
        made.writestr("new/102_Tran.csv", "".join(f"{line}\r\n" for line in lines))
    return buffer.getvalue()


def deliver_archives(spark, root, contents):
    rows = [(n, dt.datetime(2013, 7, 1), len(c), bytearray(c)) for n, c in contents.items()]
    spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary").write.mode(
        "append").parquet(f"{root}/landing_archives.parquet")


def test_forecast_beats_repeating_the_last_period(spark, sf001, dirty):
    rows = reports.forecast_product_demand(spark, sf001).collect()
    assert all(r.prevision_prueba >= 0 and r.prevision >= 0 for r in rows)
    error, naive = (sum(abs(r[c] - r.unidades_recientes) for r in rows) for c in ("prevision_prueba", "unidades_previas"))
    assert error < naive
    units = reports.kpis(spark, dirty).first().total_unidades
    few = reports.forecast_product_demand(spark, dirty).collect()  # five weeks of baskets
    assert 0 < sum(r.unidades_recientes + r.unidades_previas for r in few) == units
