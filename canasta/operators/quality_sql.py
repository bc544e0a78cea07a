"""Reference SQL (DuckDB) for the data-quality reports, over the raw tables."""

from canasta.sources.store_files_sql import BASKETS_CTE

DATA_QUALITY_REPORT_SQL = r"""
WITH raw AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS d,
         list_filter(regexp_split_to_array(coalesce(products, ''), '\s+'), lambda t: t <> '') AS toks,
         TRY_CAST(NULLIF(regexp_extract(regexp_extract(source_file, '([^/\\]*)$', 1), '^(\d+)', 1), '') AS INTEGER)
           AS file_store
  FROM basket_lines),
tok AS (SELECT TRY_CAST(t AS BIGINT) AS product_id FROM (SELECT unnest(toks) AS t FROM raw)
        WHERE regexp_full_match(t, '[0-9]+')),
checks AS (
  SELECT 1 AS o, 'lines' AS "check", (SELECT count(*) FROM raw) AS rows
  UNION ALL SELECT 2, 'bad_date', (SELECT count(*) FROM raw WHERE d IS NULL)
  UNION ALL SELECT 3, 'null_store', (SELECT count(*) FROM raw WHERE store_id IS NULL)
  UNION ALL SELECT 4, 'null_customer', (SELECT count(*) FROM raw WHERE customer_id IS NULL)
  UNION ALL SELECT 5, 'store_file_mismatch',
    (SELECT count(*) FROM raw WHERE store_id IS NOT NULL AND store_id IS DISTINCT FROM file_store)
  UNION ALL SELECT 6, 'empty_basket', (SELECT count(*) FROM raw WHERE len(toks) = 0)
  UNION ALL SELECT 7, 'bad_token_lines',
    (SELECT count(*) FROM raw WHERE len(list_filter(toks, lambda t: NOT regexp_full_match(t, '[0-9]+'))) > 0)
  UNION ALL SELECT 8, 'repeated_lines',
    (SELECT count(*) FROM basket_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines))
  UNION ALL SELECT 9, 'uncatalogued_units',
    (SELECT count(*) FROM tok WHERE product_id NOT IN
       (SELECT product_id FROM product_category_links WHERE product_id IS NOT NULL))
  UNION ALL SELECT 10, 'duplicate_links',
    (SELECT count(*) FROM product_category_links)
      - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_links))
  UNION ALL SELECT 11, 'unknown_category_links',
    (SELECT count(*) FROM product_category_links
      WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM category_catalog)))
SELECT "check", CAST(rows AS BIGINT) AS rows FROM checks
"""

DUPLICATE_LINES_SQL = r"""
SELECT source_file, delivered_at, date, store_id, customer_id, products, count(*) AS copies
FROM basket_lines GROUP BY ALL HAVING count(*) > 1
"""

DELIVERY_PROFILE_SQL = r"""
WITH raw AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS d
  FROM basket_lines),
flagged AS (SELECT *, (d IS NOT NULL AND store_id IS NOT NULL AND customer_id IS NOT NULL) AS ok FROM raw)
SELECT source_file, max(delivered_at) AS delivered_at, count(*) AS lines,
       count(*) FILTER (WHERE NOT ok) AS rejected,
       min(d) FILTER (WHERE ok) AS first_date, max(d) FILTER (WHERE ok) AS last_date,
       count(*) FILTER (WHERE ok AND d < CAST(timezone('UTC', delivered_at) AS DATE) - 7) AS late_lines
FROM flagged GROUP BY source_file
"""

QUARANTINED_LINES_SQL = r"""
WITH raw AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS d
  FROM basket_lines)
SELECT source_file, delivered_at, date, store_id, customer_id, products,
       CASE WHEN d IS NULL THEN 'bad_date' WHEN store_id IS NULL THEN 'null_store'
            ELSE 'null_customer' END AS reject_reason
FROM raw WHERE d IS NULL OR store_id IS NULL OR customer_id IS NULL
"""

LATE_LINE_IMPACT_SQL = BASKETS_CTE + r"""
, deliveries AS (SELECT source_file, min(delivered_at) AS delivered_at FROM basket_lines GROUP BY source_file),
own AS (SELECT source_file, store_id, d, count(*) AS n FROM lines
        WHERE d IS NOT NULL AND store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
flagged AS (
  SELECT o.*, EXISTS (SELECT 1 FROM own p JOIN deliveries q USING (source_file)
                      WHERE p.store_id = o.store_id AND p.d = o.d AND q.delivered_at < e.delivered_at) AS late
  FROM own o JOIN deliveries e USING (source_file))
SELECT source_file, delivered_at, CAST(coalesce(sum(n), 0) AS BIGINT) AS baskets,
       CAST(coalesce(sum(n) FILTER (late), 0) AS BIGINT) AS late_baskets,
       count(*) FILTER (late) AS changed_dates
FROM deliveries LEFT JOIN flagged USING (source_file) GROUP BY ALL
"""
