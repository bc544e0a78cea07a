"""Reference SQL (DuckDB) for pairs of products and categories bought together, over the raw tables."""

from canasta.sources.store_files_sql import BASKETS_CTE

PRODUCT_PAIR_COUNTS_SQL = BASKETS_CTE + r"""
, bp AS (SELECT DISTINCT transaction_id, product_id FROM units)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS transacciones
FROM bp a JOIN bp b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CATEGORY_AFFINITY_BY_STORE_SQL = BASKETS_CTE + r"""
, held AS (SELECT DISTINCT store_id, transaction_id, category_name FROM units JOIN names USING (product_id)),
totals AS (SELECT store_id, count(DISTINCT transaction_id) AS n FROM held GROUP BY store_id),
single AS (SELECT store_id, category_name, count(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.store_id, a.category_name AS a, b.category_name AS b, count(*) AS n
          FROM held a JOIN held b USING (transaction_id) WHERE a.category_name < b.category_name GROUP BY ALL)
SELECT x.store_id, x.category_name AS category_a, y.category_name AS category_b,
       coalesce(p.n, 0) AS transacciones, coalesce(p.n, 0)::DOUBLE * t.n / (x.n * y.n) AS lift
FROM single x JOIN single y ON x.store_id = y.store_id AND x.category_name < y.category_name
JOIN totals t ON t.store_id = x.store_id
LEFT JOIN pairs p ON p.store_id = x.store_id AND p.a = x.category_name AND p.b = y.category_name
"""
