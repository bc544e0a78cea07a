"""Reference SQL (DuckDB) for the blob readers, over the raw ``cloud_blobs``
table. Used by the tests to check the Spark readers."""

_DECODED = r"""
WITH first AS (
  SELECT path, modified_at, TRY_CAST(content AS JSON) AS j FROM cloud_blobs),
decoded AS (
  SELECT path, modified_at,
         coalesce(json_type(j) = 'VARCHAR', false) AS double_encoded,
         CASE WHEN json_type(j) = 'VARCHAR' THEN TRY_CAST(j ->> '$' AS JSON) ELSE j END AS v
  FROM first),
kinds AS (
  SELECT path, modified_at, double_encoded, v,
         CASE WHEN json_type(v) = 'ARRAY' THEN v
              WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.exploded') = 'ARRAY'
                THEN v -> '$.exploded' END AS arr,
         coalesce(json_type(v) = 'OBJECT' AND list_contains(json_keys(v), 'kpis'), false) AS is_doc
  FROM decoded)
"""

_ITEMS = _DECODED + r"""
, elements AS (
  SELECT path, modified_at, unnest(json_extract(arr, '$[*]')) AS e
  FROM kinds WHERE NOT is_doc AND arr IS NOT NULL),
items AS (
  SELECT path, modified_at,
         e ->> 'transaction_id' AS transaction_id,
         CASE WHEN regexp_full_match(e ->> 'date', '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(e ->> 'date' AS DATE) END AS date,
         CASE WHEN regexp_full_match(e ->> 'store_id', '[0-9]+')
              THEN TRY_CAST(e ->> 'store_id' AS INTEGER) END AS store_id,
         CASE WHEN regexp_full_match(e ->> 'customer_id', '[0-9]+')
              THEN TRY_CAST(e ->> 'customer_id' AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(e ->> 'product_id', '[0-9]+')
              THEN TRY_CAST(e ->> 'product_id' AS BIGINT) END AS product_id
  FROM elements WHERE json_type(e) = 'OBJECT')
"""

IMPORT_CLOUD_BLOBS_SQL = _DECODED + r"""
SELECT path, modified_at,
       CASE WHEN is_doc THEN 'snapshot' WHEN arr IS NOT NULL THEN 'exploded' ELSE 'other' END AS kind,
       double_encoded,
       CASE WHEN NOT is_doc AND arr IS NOT NULL THEN CAST(json_array_length(arr) AS BIGINT) END AS unit_rows
FROM kinds
"""

READ_ITEMS_JSON_SQL = _ITEMS + r"""
SELECT path, transaction_id, date, store_id, customer_id, product_id FROM items
"""

UPSERT_CLOUD_UNITS_SQL = _ITEMS + r"""
, valid AS (
  SELECT * FROM items
  WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND store_id IS NOT NULL
    AND customer_id IS NOT NULL AND product_id IS NOT NULL),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY transaction_id ORDER BY modified_at DESC, path DESC) AS r
  FROM valid)
SELECT transaction_id, date, store_id, customer_id, product_id, path AS source_path
FROM ranked WHERE r = 1
"""

SNAPSHOT_TABLES_SQL = _DECODED + r"""
, doc AS (SELECT v FROM kinds WHERE is_doc ORDER BY modified_at DESC, path DESC LIMIT 1),
kpis AS (
  SELECT 'kpis' AS section, 1 AS position, 'total_unidades' AS item,
         TRY_CAST(v ->> '$.kpis.total_unidades_vendidas' AS BIGINT) AS value
  FROM doc WHERE json_type(v, '$.kpis') = 'OBJECT'
  UNION ALL
  SELECT 'kpis', 2, 'total_transacciones', TRY_CAST(v ->> '$.kpis.total_transacciones' AS BIGINT)
  FROM doc WHERE json_type(v, '$.kpis') = 'OBJECT'),
lists AS (
  SELECT 'top_productos' AS section, json_extract(v, '$.top_10_productos[*]') AS l, 'product_id' AS k, 'volumen' AS val FROM doc
  UNION ALL SELECT 'top_clientes', json_extract(v, '$.top_10_clientes[*]'), 'customer_id', 'compras' FROM doc
  UNION ALL SELECT 'categorias', json_extract(v, '$.categorias_rentables[*]'), 'categoria', 'volumen' FROM doc
  UNION ALL SELECT 'dias', json_extract(v, '$.linea_tiempo_dias[*]'), 'fecha', 'transacciones' FROM doc),
entries AS (
  SELECT section, k, val, generate_subscripts(l, 1) AS position, unnest(l) AS e FROM lists)
SELECT section, CAST(position AS INTEGER) AS position, item, value FROM kpis
UNION ALL
SELECT section, CAST(position AS INTEGER), e ->> k, TRY_CAST(e ->> val AS BIGINT) FROM entries
"""
