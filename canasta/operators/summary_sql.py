"""Reference SQL (DuckDB) for the headline and basket-level reports, over
the raw tables. Used by the tests to check the Spark reports."""

from canasta.sources.store_files_sql import BASKETS_CTE

KPIS_SQL = BASKETS_CTE + r"""
SELECT (SELECT count(*) FROM units) AS total_unidades,
       (SELECT count(*) FROM baskets) AS total_transacciones,
       (SELECT count(DISTINCT customer_id) FROM units) AS clientes_unicos,
       (SELECT count(DISTINCT product_id) FROM units) AS productos_distintos,
       (SELECT count(DISTINCT store_id) FROM units) AS tiendas,
       coalesce(round_even((SELECT count(*) FROM units)::DOUBLE
                           / nullif((SELECT count(*) FROM baskets), 0), 1), 0.0)
         AS promedio_productos_por_transaccion
"""

KPIS_BY_STORE_SQL = BASKETS_CTE + r"""
SELECT s.store_id,
       coalesce(u.units, 0)::BIGINT AS total_unidades,
       s.baskets AS total_transacciones,
       coalesce(u.customers, 0)::BIGINT AS clientes_unicos,
       coalesce(u.products, 0)::BIGINT AS productos_distintos,
       coalesce(u.stores, 0)::BIGINT AS tiendas,
       round_even(coalesce(u.units, 0)::DOUBLE / s.baskets, 1) AS promedio_productos_por_transaccion
FROM (SELECT store_id, count(*) AS baskets FROM baskets GROUP BY store_id) s
LEFT JOIN (SELECT store_id, count(*) AS units, count(DISTINCT customer_id) AS customers,
                  count(DISTINCT product_id) AS products, count(DISTINCT store_id) AS stores
           FROM units GROUP BY store_id) u USING (store_id)
"""

KPIS_BY_STORE_MONTH_SQL = BASKETS_CTE + r"""
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS mes,
       count(*) AS transacciones, CAST(sum(units) AS BIGINT) AS unidades,
       count(DISTINCT CASE WHEN units > 0 THEN customer_id END) AS clientes_unicos,
       round_even(sum(units)::DOUBLE / count(*), 1) AS promedio_productos_por_transaccion
FROM sizes GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = BASKETS_CTE + r"""
, counts AS (SELECT product_id, count(*) AS unidades FROM units GROUP BY product_id),
labels AS (SELECT product_id, string_agg(category_name, ' / ' ORDER BY category_name COLLATE "C") AS category_name
           FROM names GROUP BY product_id),
ranked AS (SELECT row_number() OVER (ORDER BY unidades DESC, product_id) AS rank, * FROM counts)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_id,
       coalesce(l.category_name, 'SIN CATEGORIA') AS category_name,
       'Prod. ' || r.product_id || ' (' || coalesce(l.category_name, 'SIN CATEGORIA') || ')' AS label,
       r.unidades
FROM ranked r LEFT JOIN labels l USING (product_id)
WHERE r.rank <= 10
"""

TOP_CUSTOMERS_SQL = BASKETS_CTE + r"""
, per_customer AS (
  SELECT customer_id, count(*) AS transacciones, CAST(sum(units) AS BIGINT) AS unidades
  FROM sizes GROUP BY customer_id),
distinct_products AS (
  SELECT customer_id, count(DISTINCT product_id) AS productos_distintos FROM units GROUP BY customer_id),
ranked AS (SELECT row_number() OVER (ORDER BY transacciones DESC, customer_id) AS rank, * FROM per_customer)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, 'Cliente ' || customer_id AS label,
       transacciones, unidades, coalesce(productos_distintos, 0)::BIGINT AS productos_distintos
FROM ranked LEFT JOIN distinct_products USING (customer_id)
WHERE rank <= 10
"""

TOP_PRODUCTS_BY_STORE_SQL = BASKETS_CTE + r"""
, counts AS (SELECT store_id, product_id, count(*) AS unidades FROM units GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY unidades DESC, product_id) AS rank
           FROM counts)
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, unidades FROM ranked WHERE rank <= 10
"""

LIST_STORES_SQL = BASKETS_CTE + r"""
SELECT DISTINCT store_id FROM baskets
"""

DAILY_TRANSACTIONS_SQL = BASKETS_CTE + r"""
SELECT date AS fecha, count(*) AS transacciones FROM baskets GROUP BY date
"""

BASKET_QUANTITIES_SQL = BASKETS_CTE + r"""
SELECT product_id, quantity, count(*) AS baskets
FROM (SELECT transaction_id, product_id, count(*) AS quantity FROM units GROUP BY 1, 2)
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = BASKETS_CTE + r"""
SELECT store_id, units AS unidades, count(*) AS transacciones FROM sizes GROUP BY 1, 2
"""

STORE_PROFILE_SQL = BASKETS_CTE + r"""
SELECT store_id, count(*) AS transacciones, count(DISTINCT customer_id) AS clientes_unicos
FROM baskets GROUP BY store_id
"""

DATASET_PROFILE_SQL = BASKETS_CTE + r"""
SELECT count(*) AS transacciones, count(DISTINCT store_id) AS tiendas,
       min(date) AS first_date, max(date) AS last_date
FROM baskets
"""

STORE_WEEKDAY_PROFILE_SQL = BASKETS_CTE + r"""
SELECT store_id, CAST(isodow(date) - 1 AS INTEGER) AS day_order,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(date)] AS dia,
       count(*) AS transacciones, CAST(sum(units) AS BIGINT) AS unidades
FROM sizes GROUP BY 1, 2, 3
"""

CUSTOMER_DAY_VISITS_SQL = BASKETS_CTE + r"""
SELECT customer_id, date AS fecha, count(*) AS transacciones, CAST(sum(units) AS BIGINT) AS unidades
FROM sizes GROUP BY 1, 2
"""

CROSS_STORE_CUSTOMERS_SQL = BASKETS_CTE + r"""
SELECT customer_id, count(DISTINCT store_id) AS tiendas_visitadas
FROM baskets GROUP BY customer_id HAVING count(DISTINCT store_id) > 1
"""

STORE_CUSTOMER_OVERLAP_SQL = BASKETS_CTE + r"""
, cs AS (SELECT DISTINCT customer_id, store_id FROM baskets)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS clientes
FROM cs a JOIN cs b ON a.customer_id = b.customer_id AND a.store_id < b.store_id
GROUP BY 1, 2
"""

KPIS_AFTER_JOIN_SQL = BASKETS_CTE + r"""
SELECT (SELECT count(*) FROM units u LEFT JOIN product_category_links l ON u.product_id = l.product_id)
         AS total_unidades,
       (SELECT count(*) FROM baskets) AS total_transacciones,
       (SELECT count(DISTINCT customer_id) FROM units) AS clientes_unicos,
       (SELECT count(DISTINCT product_id) FROM units) AS productos_distintos,
       (SELECT count(DISTINCT store_id) FROM units) AS tiendas,
       coalesce(round_even((SELECT count(*) FROM units u LEFT JOIN product_category_links l
                              ON u.product_id = l.product_id)::DOUBLE
                           / nullif((SELECT count(*) FROM baskets), 0), 1), 0.0)
         AS promedio_productos_por_transaccion
"""
