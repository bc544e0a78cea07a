"""Reference SQL (DuckDB) for the time-series reports, over the raw tables."""

from canasta.sources.store_files_sql import BASKETS_CTE


def _series(period: str, value: str) -> str:
    return BASKETS_CTE + f"""
SELECT CAST({period} AS DATE) AS periodo, CAST({value} AS BIGINT) AS valor FROM sizes GROUP BY 1
"""


TIME_SERIES_DAILY_TRANSACTIONS_SQL = _series("date", "count(*)")
TIME_SERIES_DAILY_UNITS_SQL = _series("date", "sum(units)")
TIME_SERIES_WEEKLY_TRANSACTIONS_SQL = _series("date_trunc('week', date)", "count(*)")
TIME_SERIES_WEEKLY_UNITS_SQL = _series("date_trunc('week', date)", "sum(units)")
TIME_SERIES_MONTHLY_TRANSACTIONS_SQL = _series("date_trunc('month', date)", "count(*)")
TIME_SERIES_MONTHLY_UNITS_SQL = _series("date_trunc('month', date)", "sum(units)")

TIME_SERIES_BY_STORE_SQL = BASKETS_CTE + r"""
SELECT CAST(date_trunc('week', date) AS DATE) AS periodo, store_id, 'Tienda ' || store_id AS label,
       count(*) AS transacciones, CAST(sum(units) AS BIGINT) AS unidades
FROM sizes GROUP BY 1, 2
"""

MOVING_AVERAGE_7D_SQL = BASKETS_CTE + r"""
, daily AS (SELECT date AS periodo, count(*) AS valor FROM sizes GROUP BY 1)
SELECT d.periodo, d.valor,
       CASE WHEN d.periodo >= (SELECT min(periodo) FROM daily) + 6
            THEN (SELECT sum(x.valor) FROM daily x
                  WHERE x.periodo BETWEEN d.periodo - 6 AND d.periodo) / 7.0 END AS media_movil
FROM daily d
"""

WEEKDAY_WEEK_COUNTS_SQL = BASKETS_CTE + r"""
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS week,
       CAST(isodow(date) - 1 AS INTEGER) AS day_order,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(date)] AS dia,
       count(*) AS transacciones
FROM sizes GROUP BY 1, 2, 3, 4
"""


def _pivot() -> str:
    weeks = ",\n       ".join(
        f"count(*) FILTER (WHERE week(b.date) = {w}) AS w{w:02d}" for w in range(1, 54))
    return BASKETS_CTE + f"""
, days AS (SELECT * FROM (VALUES (0, 'Lunes'), (1, 'Martes'), (2, 'Miercoles'), (3, 'Jueves'),
                                 (4, 'Viernes'), (5, 'Sabado'), (6, 'Domingo')) t(day_order, dia)),
year_baskets AS (SELECT date FROM sizes WHERE isoyear(date) = 2013),
counts AS (
  SELECT CAST(isodow(b.date) - 1 AS INTEGER) AS day_order,
       {weeks}
  FROM year_baskets b GROUP BY 1)
SELECT d.day_order, d.dia, {", ".join(f"nullif(c.w{w:02d}, 0) AS w{w:02d}" for w in range(1, 54))}
FROM days d LEFT JOIN counts c USING (day_order)
"""


WEEKDAY_WEEK_PIVOT_SQL = _pivot()
