"""Reference SQL (DuckDB) for the comparison of published figures with the
baskets. Used by the tests to check the Spark report."""

from canasta.sources.blobs_sql import SNAPSHOT_TABLES_SQL
from canasta.sources.store_files_sql import BASKETS_CTE

RECONCILE_RESULTS_SQL = BASKETS_CTE + r"""
, published AS (SELECT * FROM (""" + SNAPSHOT_TABLES_SQL + r""") WHERE section <> 'kpis' OR value IS NOT NULL),
actual AS (
  SELECT 'kpis' AS section, 'total_unidades' AS item, count(*) AS n FROM units
  UNION ALL SELECT 'kpis', 'total_transacciones', count(*) FROM baskets
  UNION ALL SELECT 'top_productos', CAST(product_id AS VARCHAR), count(*) FROM units GROUP BY ALL
  UNION ALL SELECT 'top_clientes', CAST(customer_id AS VARCHAR), count(*) FROM baskets GROUP BY ALL
  UNION ALL SELECT 'categorias', coalesce(category_name, 'SIN CATEGORIA'), count(*)
            FROM units LEFT JOIN names USING (product_id) GROUP BY ALL
  UNION ALL SELECT 'dias', CAST(date AS VARCHAR), count(*) FROM baskets GROUP BY ALL)
SELECT p.section, p.item, p.value AS published, coalesce(a.n, 0) AS actual, coalesce(a.n, 0) - p.value AS difference
FROM published p LEFT JOIN actual a ON a.section = p.section AND a.item = trim(p.item)
UNION ALL
SELECT a.section, a.item, NULL, a.n, NULL FROM actual a
WHERE a.section IN ('categorias', 'dias')
  AND NOT EXISTS (SELECT 1 FROM published p WHERE p.section = a.section AND trim(p.item) = a.item)
"""
