"""Reference SQL (DuckDB dialect) for cleaned store lines.

``BASKETS_CTE`` opens a WITH clause defining ``baskets``, ``sizes``,
``units``, ``cats`` and ``names`` over the raw tables ``basket_lines``,
``category_catalog`` and ``product_category_links``. Reference queries
elsewhere append their final SELECT to it. Basket ids here are row
numbers, which suffice for counting within one query.
"""

BASKETS_CTE = r"""
WITH lines AS MATERIALIZED (
  SELECT row_number() OVER () AS transaction_id, *,
         TRY_CAST(NULLIF(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS d
  FROM basket_lines
),
baskets AS (
  SELECT transaction_id, d AS date, store_id, customer_id,
         list_filter(list_transform(
             list_filter(regexp_split_to_array(coalesce(products, ''), '\s+'),
                         lambda t: regexp_full_match(t, '[0-9]+')),
             lambda t: TRY_CAST(t AS BIGINT)), lambda x: x IS NOT NULL) AS product_ids
  FROM lines
  WHERE d IS NOT NULL AND store_id IS NOT NULL AND customer_id IS NOT NULL
),
sizes AS (
  SELECT transaction_id, date, store_id, customer_id, CAST(len(product_ids) AS BIGINT) AS units
  FROM baskets
),
units AS (
  SELECT transaction_id, date, store_id, customer_id, unnest(product_ids) AS product_id
  FROM baskets
),
cats AS (
  SELECT category_id, regexp_replace(category_name, '^\s+|\s+$', '', 'g') AS category_name
  FROM category_catalog
),
names AS (
  SELECT DISTINCT l.product_id, c.category_name
  FROM product_category_links l JOIN cats c ON l.category_id = c.category_id
)
"""
