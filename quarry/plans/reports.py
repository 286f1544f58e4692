"""Reports over the sales tables and the client logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import event_time_text
from quarry.operators.relational import global_positions, top_n_per_group
from quarry.session import shared_root
from quarry.sources.tables import read_table


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n products with the highest revenue in each category; revenue is summed per part before the join."""
    price, discount = F.col("l_extendedprice").cast("double"), F.col("l_discount").cast("double")
    finite = [(c > float("-inf")) & (c < float("inf")) for c in (price, discount)]
    per_part = (read_table(spark, data_dir, "lineitem").where(finite[0] & finite[1])
                .groupBy(F.col("l_partkey").alias("p_partkey")).agg(F.sum(price * (1 - discount)).alias("revenue")))
    parts = read_table(spark, data_dir, "part", ["p_partkey", "p_name", "p_type"]).dropna()
    products = (per_part.join(parts, "p_partkey").groupBy(F.col("p_type").alias("category"), F.col("p_name").alias("product"))
                .agg(F.round(F.sum("revenue")).cast("long").alias("revenue")))
    ranked = top_n_per_group(products, "category", [F.col("revenue").desc(), F.col("product").asc()], n)
    return ranked.select("category", "rank", "product", "revenue")


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text times of all client versions in one layout; null where the text has none of the known ones."""
    return read_table(spark, data_dir, "app_logs").select(
        "log_id", "time_text", event_time_text(F.col("time_text")).alias("event_time"))


def join_scores_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer, numbered from the lowest total to the highest."""
    shared_root(spark)
    customers = read_table(spark, data_dir, "customer", ["c_custkey", "c_name"])
    orders = read_table(spark, data_dir, "orders", ["o_custkey", "o_orderkey", "o_totalprice"])
    joined = customers.join(orders, F.col("c_custkey") == F.col("o_custkey")).drop("o_custkey")
    placed = global_positions(joined, [F.col("o_totalprice").asc_nulls_first(), F.col("o_orderkey").asc()])
    return placed.select("position", "c_custkey", "c_name", "o_orderkey", F.col("o_totalprice").cast("double"))


# The same results for DuckDB, over the raw tables as views.
TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH products AS (
  SELECT p_type AS category, p_name AS product,
         CAST(floor(sum(l_extendedprice * (1 - l_discount)) + 0.5) AS BIGINT) AS revenue
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE isfinite(l_extendedprice) AND isfinite(l_discount) AND p_name IS NOT NULL AND p_type IS NOT NULL
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product) AS rank FROM products)
SELECT category, rank, product, revenue FROM ranked WHERE rank <= 3
"""

NORMALIZE_EVENT_TIMES_SQL = """
WITH t AS (
  SELECT *, rpad(left(regexp_replace(time_text, '[^0-9]', '', 'g'), 14), 14, '0') AS d,
         regexp_full_match(time_text, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}([. ]\\d{3})?)?')
         OR regexp_full_match(time_text, '\\d{8}|\\d{10}|\\d{14}') AS known
  FROM app_logs)
SELECT log_id, time_text,
       CASE WHEN known AND left(d, 4) <> '0000' THEN strftime(try_strptime(d, '%Y%m%d%H%M%S'), '%Y-%m-%d %H:%M:%S') END
         AS event_time
FROM t
"""

JOIN_SCORES_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY o_totalprice NULLS FIRST, o_orderkey) AS position,
       c_custkey, c_name, o_orderkey, o_totalprice
FROM customer JOIN orders ON c_custkey = o_custkey
"""
