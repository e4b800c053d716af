"""Histogram and bounds jobs over the shared tables lineitem and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.histograms import (
    assign_bars,
    count_bars,
    histogram,
    histogram_with_bounds,
    min_max,
    sum_bar_counts,
)
from tally.sources.tables import load_table
from tally.sources.writers import bounds_line, check_not_input, pairs_line, write_bounds, write_sorted


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "lineitem").select(F.col("l_extendedprice").alias("x"), "l_returnflag")


def _balances(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "customer").select("c_custkey", F.col("c_acctbal").alias("x"))


def lineitem_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """10-bar equal-width histogram of line-item extended prices."""
    return histogram(_prices(spark, folder), "x", 10)


def returnflag_merged_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Partial price histograms per return flag against the global range, merged."""
    p = _prices(spark, folder)
    bounds = min_max(p, "x")
    parts = count_bars(assign_bars(p, "x", bounds, 10, cap=True), by=["l_returnflag"])
    return sum_bar_counts(parts)


def customer_balance_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest customer balance."""
    return min_max(_balances(spark, folder), "x")


def customer_balance_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with the 10-bar bar of its balance over the balances' range."""
    c = _balances(spark, folder)
    return assign_bars(c, "x", min_max(c, "x"), 10, cap=True).select("c_custkey", "bar")


def customer_balance_fixed_range(spark: SparkSession, folder: str) -> DataFrame:
    """Balances against the fixed range 0 to 5000 in 5 bars, out-of-range bars kept."""
    bounds = spark.range(1).select(F.lit(0.0).alias("lo"), F.lit(5000.0).alias("hi"))
    return histogram_with_bounds(_balances(spark, folder), "x", bounds, 5)


def bar_lines(bars: DataFrame) -> DataFrame:
    """(pos, line) with line = bar<TAB>n in ascending numeric bar order.

    A histogram has at most one row per bar, so numbering its rows in one
    task is bounded by the bar count.
    """
    rank = F.row_number().over(Window.orderBy("bar")) - 1
    return bars.select(rank.cast("bigint").alias("pos"), pairs_line("bar", "n").alias("line"))


def price_sorted_bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 12-bar price histogram as sorted bar<TAB>count lines."""
    return bar_lines(histogram(_prices(spark, folder), "x", 12))


def customer_bounds_lines(customer: DataFrame) -> DataFrame:
    """The single bounds line 1<TAB>min<SPACE>max of the balances."""
    b = min_max(customer.select(F.col("c_acctbal").alias("x")), "x")
    return b.select(bounds_line(F.col("lo"), F.col("hi")).alias("line"))


def customer_bounds_line(spark: SparkSession, folder: str) -> DataFrame:
    """The bounds line of customer balances."""
    return customer_bounds_lines(load_table(spark, folder, "customer"))


def run_price_histogram(lineitem: DataFrame, out_dir: str, n_bars: int = 12) -> None:
    """Write the price histogram to one text file of bar<TAB>n lines in bar order, replacing ``out_dir``."""
    check_not_input(lineitem, out_dir)
    write_sorted(histogram(lineitem, "l_extendedprice", n_bars), "bar", "n", out_dir)


def run_customer_bounds(customer: DataFrame, out_dir: str) -> None:
    """Save the customer balances' bounds as the only line in ``out_dir``, replacing it."""
    check_not_input(customer, out_dir)
    write_bounds(min_max(customer, "c_acctbal"), out_dir)


# ------------------------------------------------------------ DuckDB SQL
# Statements of what the queries above return, over the tables registered
# as views under their own names.

_PRICE = """price AS (SELECT CASE WHEN l_extendedprice = 0 THEN 0.0 ELSE l_extendedprice END AS x, l_returnflag
          FROM lineitem WHERE isfinite(l_extendedprice)),
pb AS (SELECT min(x) AS lo, max(x) AS hi FROM price)"""
_BAL = """bal AS (SELECT c_custkey, c_acctbal AS x FROM customer),
bb AS (SELECT min(x) FILTER (WHERE isfinite(x)) AS lo, max(x) FILTER (WHERE isfinite(x)) AS hi FROM bal)"""


def _bar(n: int) -> str:
    return f"least(CASE WHEN x = hi THEN {n - 1} ELSE floor((x - lo) * {n} / (hi - lo)) END, {n - 1})::BIGINT"


ORACLE_SQL = {
    "lineitem_price_histogram": f"WITH {_PRICE} SELECT {_bar(10)} AS bar, count(*) AS n FROM price, pb GROUP BY 1",
    "returnflag_merged_histogram": f"""WITH {_PRICE}
SELECT bar, sum(c)::BIGINT AS n FROM (SELECT l_returnflag, {_bar(10)} AS bar, count(*) AS c FROM price, pb GROUP BY 1, 2)
GROUP BY bar""",
    "customer_balance_min_max": f"WITH {_BAL} SELECT lo + 0.0 AS lo, hi + 0.0 AS hi FROM bb WHERE lo IS NOT NULL",
    "customer_balance_bars": f"""WITH {_BAL}
SELECT c_custkey, CASE WHEN isfinite(x) THEN {_bar(10)} END AS bar FROM bal, bb""",
    "customer_balance_fixed_range": """SELECT (CASE WHEN x = 5000 THEN 4 ELSE floor(x * 5 / 5000) END)::BIGINT AS bar, count(*) AS n
FROM (SELECT c_acctbal AS x FROM customer WHERE isfinite(c_acctbal)) GROUP BY 1""",
    "price_sorted_bar_lines": f"""WITH {_PRICE}
SELECT (row_number() OVER (ORDER BY bar) - 1)::BIGINT AS pos, bar || chr(9) || n AS line
FROM (SELECT {_bar(12)} AS bar, count(*) AS n FROM price, pb GROUP BY 1)""",
}
