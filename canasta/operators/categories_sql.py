"""Reference SQL (DuckDB) for the category reports, over the raw tables."""

from canasta.sources.store_files_sql import BASKETS_CTE

_UNIT_NAMES = r"""
, unit_names AS (
  SELECT u.transaction_id, u.store_id, u.date, u.product_id,
         coalesce(n.category_name, 'SIN CATEGORIA') AS category_name
  FROM units u LEFT JOIN names n USING (product_id))
"""

CATEGORY_TOTALS_SQL = BASKETS_CTE + _UNIT_NAMES + r"""
SELECT category_name, count(*) AS unidades, count(DISTINCT transaction_id) AS transacciones
FROM unit_names GROUP BY category_name
"""

CATEGORY_COVERAGE_SQL = BASKETS_CTE + r"""
, flagged AS (SELECT u.product_id, EXISTS (SELECT 1 FROM names n WHERE n.product_id = u.product_id) AS named
              FROM units u)
SELECT CAST(count(*) FILTER (WHERE NOT named) AS BIGINT) AS sin_categoria,
       coalesce(round_even(100.0 * count(*) FILTER (WHERE NOT named) / nullif(count(*), 0), 1), 0.0)
         AS porcentaje_sin_categoria
FROM flagged
"""

TOP_CATEGORIES_SQL = BASKETS_CTE + _UNIT_NAMES + r"""
, counts AS (SELECT category_name, count(*) AS unidades, count(DISTINCT transaction_id) AS transacciones
             FROM unit_names WHERE category_name <> 'SIN CATEGORIA' GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY unidades DESC, category_name COLLATE "C") AS rank, * FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, category_name, unidades, transacciones FROM ranked WHERE rank <= 10
"""

TOP_CATEGORIES_BY_BASKETS_SQL = BASKETS_CTE + _UNIT_NAMES + r"""
, counts AS (SELECT category_name, count(*) AS unidades, count(DISTINCT transaction_id) AS transacciones
             FROM unit_names WHERE category_name <> 'SIN CATEGORIA' GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY transacciones DESC, category_name COLLATE "C") AS rank, *
           FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, category_name, unidades, transacciones FROM ranked WHERE rank <= 10
"""

CATEGORY_SHARE_SQL = BASKETS_CTE + r"""
, counts AS (SELECT n.category_name, count(*) AS valor FROM units u JOIN names n USING (product_id) GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY valor DESC, category_name COLLATE "C") AS rank, * FROM counts),
slices AS (
  SELECT CAST(rank AS INTEGER) AS rank, category_name, valor FROM ranked WHERE rank <= 8
  UNION ALL
  SELECT 9, 'OTRAS', CAST(sum(valor) AS BIGINT) FROM ranked WHERE rank > 8 HAVING sum(valor) > 0)
SELECT rank, category_name, CAST(valor AS BIGINT) AS valor, valor / sum(valor) OVER () AS share FROM slices
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = BASKETS_CTE + r"""
, counts AS (SELECT product_id, count(*) AS unidades FROM units GROUP BY 1),
joined AS (SELECT n.category_name, c.product_id, c.unidades,
                  row_number() OVER (PARTITION BY n.category_name ORDER BY c.unidades DESC, c.product_id) AS rank
           FROM counts c JOIN names n USING (product_id))
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, unidades FROM joined WHERE rank <= 5
"""

CATEGORY_MIX_BY_STORE_SQL = BASKETS_CTE + _UNIT_NAMES + r"""
SELECT store_id, category_name, count(*) AS unidades, count(DISTINCT transaction_id) AS transacciones
FROM unit_names GROUP BY 1, 2
"""

CATEGORY_UNITS_BY_MONTH_SQL = BASKETS_CTE + _UNIT_NAMES + r"""
SELECT CAST(date_trunc('month', date) AS DATE) AS mes, category_name, count(*) AS unidades
FROM unit_names GROUP BY 1, 2
"""

UNMAPPED_PRODUCTS_SQL = BASKETS_CTE + r"""
SELECT product_id, count(*) AS unidades FROM units
WHERE product_id NOT IN (SELECT product_id FROM product_category_links WHERE product_id IS NOT NULL)
GROUP BY 1
"""

PRODUCT_CATEGORY_LABEL_SQL = BASKETS_CTE + r"""
, labels AS (SELECT product_id, string_agg(category_name, ' / ' ORDER BY category_name COLLATE "C") AS category_name
             FROM names GROUP BY product_id)
SELECT s.product_id, coalesce(l.category_name, 'SIN CATEGORIA') AS category_name
FROM (SELECT DISTINCT product_id FROM units) s LEFT JOIN labels l USING (product_id)
"""

CATALOG_PROFILE_SQL = r"""
SELECT (SELECT count(*) FROM product_category_links) AS links,
       (SELECT count(DISTINCT product_id) FROM product_category_links) AS products,
       (SELECT count(DISTINCT l.category_id) FROM product_category_links l
          WHERE l.category_id IN (SELECT category_id FROM category_catalog)) AS referenced_categories,
       (SELECT count(*) FROM product_category_links l
          WHERE l.category_id IS NULL OR l.category_id NOT IN (SELECT category_id FROM category_catalog))
         AS unknown_links,
       (SELECT count(*) FROM category_catalog c
          WHERE c.category_id NOT IN (SELECT category_id FROM product_category_links
                                      WHERE category_id IS NOT NULL)) AS empty_categories
"""

CATALOG_CATEGORY_SIZES_SQL = r"""
SELECT c.category_id, regexp_replace(c.category_name, '^\s+|\s+$', '', 'g') AS category_name,
       (SELECT count(DISTINCT l.product_id) FROM product_category_links l
         WHERE l.category_id = c.category_id) AS productos
FROM category_catalog c
"""

LOAD_CATALOG_SQL = r"""
SELECT DISTINCT l.product_id, l.category_id,
       regexp_replace(c.category_name, '^\s+|\s+$', '', 'g') AS category_name
FROM product_category_links l JOIN category_catalog c ON l.category_id = c.category_id
WHERE l.product_id IS NOT NULL
"""

SUGGEST_CATEGORIES_SQL = BASKETS_CTE + r""", missing AS (
  SELECT DISTINCT transaction_id, product_id FROM units WHERE product_id NOT IN (SELECT product_id FROM names)
), found AS (
  SELECT transaction_id, category_name, count(*) AS n FROM units JOIN names USING (product_id) GROUP BY 1, 2
), common AS (
  SELECT product_id, category_name, CAST(sum(n) AS HUGEINT) AS comunes FROM missing JOIN found USING (transaction_id) GROUP BY 1, 2
), shares AS (SELECT category_name, CAST(sum(n) AS HUGEINT) AS n, (SELECT CAST(sum(n) AS HUGEINT) FROM found) AS total FROM found GROUP BY 1),
excess AS (
  SELECT *, sum(comunes) OVER (PARTITION BY product_id) AS seen FROM common JOIN shares USING (category_name)
), best AS (
  SELECT * FROM excess WHERE comunes * total > seen * n
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY comunes * total - seen * n DESC, comunes DESC, category_name) = 1
)
SELECT m.product_id, m.transacciones, b.category_name, CAST(b.comunes AS BIGINT) AS comunes,
       CAST(b.seen AS DOUBLE) * b.n / b.total AS esperadas
FROM (SELECT product_id, count(*) AS transacciones FROM missing GROUP BY 1) m LEFT JOIN best b USING (product_id)
"""
