"""Reference SQL (DuckDB) for the box-plot reports, over the raw tables."""

from canasta.sources.store_files_sql import BASKETS_CTE

_BOX = r"""
, q AS (SELECT g, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY g)
SELECT q.g AS {group},
       least(q.q1, min(vals.v) FILTER (WHERE vals.v >= q.q1 - 1.5 * (q.q3 - q.q1)))::DOUBLE AS min,
       q.q1::DOUBLE AS q1, q.median::DOUBLE AS median, q.q3::DOUBLE AS q3,
       greatest(q.q3, max(vals.v) FILTER (WHERE vals.v <= q.q3 + 1.5 * (q.q3 - q.q1)))::DOUBLE AS max
FROM q JOIN vals ON vals.g = q.g
GROUP BY q.g, q.q1, q.median, q.q3
"""

BOX_UNITS_BY_CATEGORY_SQL = BASKETS_CTE + r"""
, named_units AS (SELECT u.transaction_id, n.category_name FROM units u JOIN names n USING (product_id)),
top AS (SELECT category_name FROM named_units GROUP BY 1
        ORDER BY count(*) DESC, category_name COLLATE "C" LIMIT 12),
vals AS (SELECT category_name AS g, transaction_id, count(*) AS v FROM named_units
         WHERE category_name IN (SELECT category_name FROM top) GROUP BY 1, 2)
""" + _BOX.format(group="category_name")

BOX_TRANSACTIONS_BY_STORE_SQL = BASKETS_CTE + r"""
, vals AS (SELECT store_id AS g, customer_id, count(*) AS v FROM baskets GROUP BY 1, 2)
""" + _BOX.format(group="store_id")
