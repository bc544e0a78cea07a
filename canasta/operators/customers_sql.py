"""Reference SQL (DuckDB) for the customer reports, over the raw tables."""

from canasta.sources.store_files_sql import BASKETS_CTE

_FEATURES = r"""
, visits AS (SELECT customer_id, count(*) AS frecuencia, CAST(sum(units) AS BIGINT) AS volumen_total,
                    count(DISTINCT store_id) AS tiendas_visitadas FROM sizes GROUP BY 1),
prods AS (SELECT customer_id, count(DISTINCT product_id) AS p FROM units GROUP BY 1),
catsc AS (SELECT u.customer_id, count(DISTINCT n.category_name) AS c
          FROM units u JOIN names n USING (product_id) GROUP BY 1),
features AS (
  SELECT v.customer_id, frecuencia, volumen_total, CAST(coalesce(p, 0) AS BIGINT) AS productos_distintos,
         CAST(coalesce(c, 0) AS BIGINT) AS categorias_distintas, tiendas_visitadas,
         volumen_total::DOUBLE / frecuencia AS promedio_unidades
  FROM visits v LEFT JOIN prods USING (customer_id) LEFT JOIN catsc USING (customer_id)),
long AS (
  SELECT customer_id, f.name, f.i, f.value FROM features,
  LATERAL (VALUES ('frecuencia', 0, frecuencia::DOUBLE), ('volumen_total', 1, volumen_total::DOUBLE),
                  ('productos_distintos', 2, productos_distintos::DOUBLE),
                  ('categorias_distintas', 3, categorias_distintas::DOUBLE),
                  ('tiendas_visitadas', 4, tiendas_visitadas::DOUBLE),
                  ('promedio_unidades', 5, promedio_unidades)) f(name, i, value)),
pairs AS (
  SELECT a.name AS name_a, a.i AS ia, b.name AS name_b, b.i AS ib, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.customer_id = b.customer_id),
matrix AS (
  SELECT name_a AS feature_a, name_b AS feature_b, ia, ib,
         CASE WHEN var_samp(x) = 0 OR var_samp(y) = 0 OR count(*) < 2 THEN NULL
              ELSE covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r
  FROM pairs GROUP BY 1, 2, 3, 4)
"""

CUSTOMER_FEATURES_SQL = BASKETS_CTE + _FEATURES + r"""
SELECT * FROM features
"""

FEATURE_CORRELATION_SQL = BASKETS_CTE + _FEATURES + r"""
SELECT feature_a, feature_b, r FROM matrix
"""

OLS_TREND_SQL = BASKETS_CTE + _FEATURES + r"""
SELECT name_a AS x_var, name_b AS y_var,
       CASE WHEN var_samp(x) = 0 THEN NULL ELSE covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN var_samp(x) = 0 THEN NULL ELSE avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END AS intercept,
       CASE WHEN var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) * covar_samp(x, y) / (var_samp(x) * var_samp(y)) END AS r2,
       count(*) AS n
FROM pairs WHERE ia <> ib GROUP BY name_a, name_b
"""

CORRELATION_EXTREMES_SQL = BASKETS_CTE + _FEATURES + r"""
, upper AS (SELECT *, row_number() OVER (ORDER BY r DESC, ia, ib) AS pos, count(*) OVER () AS total
            FROM matrix WHERE ia < ib AND r IS NOT NULL)
SELECT 'top' AS side, CAST(pos AS INTEGER) AS rank, feature_a, feature_b, r FROM upper WHERE pos <= 3
UNION ALL
SELECT 'bottom', CAST(pos - greatest(total - 3, 0) AS INTEGER), feature_a, feature_b, r
FROM upper WHERE pos > total - 3
"""

SAMPLE_CUSTOMERS_SQL = BASKETS_CTE + _FEATURES + r"""
SELECT *, (SELECT count(*) FROM features) AS total_clientes
FROM features ORDER BY md5('42:' || customer_id) LIMIT 5000
"""

CUSTOMER_RETENTION_SQL = BASKETS_CTE + r"""
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS mes FROM baskets),
cohorts AS (SELECT customer_id, min(mes) AS cohorte FROM active GROUP BY customer_id),
cohort_sizes AS (SELECT cohorte, count(*) AS n FROM cohorts GROUP BY cohorte)
SELECT cohorte, mes, count(*) AS clientes, count(*)::DOUBLE / any_value(n) AS retencion
FROM active JOIN cohorts USING (customer_id) JOIN cohort_sizes USING (cohorte)
GROUP BY cohorte, mes
"""
