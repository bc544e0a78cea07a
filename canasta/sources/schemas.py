"""Declared schemas of every input and of the result document."""

from pyspark.sql import types as T

# A raw store line as delivered: `date|store_id|customer_id|products`.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("products", T.StringType()),
])

# The store-line table: raw lines plus the file they came in.
BASKET_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("products", T.StringType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
])

LINK_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
])

BASKET_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_ids", T.ArrayType(T.LongType())),
    T.StructField("source_file", T.StringType()),
])

UNIT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
])

# The result document, as the service stores it.
SNAPSHOT_DDL = (
    "kpis struct<total_unidades_vendidas:bigint,total_transacciones:bigint>, "
    "top_10_productos array<struct<product_id:string,volumen:bigint>>, "
    "top_10_clientes array<struct<customer_id:string,compras:bigint>>, "
    "categorias_rentables array<struct<categoria:string,volumen:bigint>>, "
    "linea_tiempo_dias array<struct<fecha:string,transacciones:bigint>>"
)

# The same document with every leaf read as text, so numbers written
# as strings survive parsing and are cast afterwards.
SNAPSHOT_TEXT_DDL = (
    "struct<kpis:struct<total_unidades_vendidas:string,total_transacciones:string>, "
    "top_10_productos:array<struct<product_id:string,volumen:string>>, "
    "top_10_clientes:array<struct<customer_id:string,compras:string>>, "
    "categorias_rentables:array<struct<categoria:string,volumen:string>>, "
    "linea_tiempo_dias:array<struct<fecha:string,transacciones:string>>>"
)
