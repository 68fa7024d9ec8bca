"""Jobs over customer account records: a declared schema, an exact state filter, a strict retype to a
narrower sales record and per-state totals. States are compared as exact text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import records
from tidewater.session import output_folder
from tidewater.sources.tables import read_declared, read_table, table_path

ACCOUNTS = "accounts"
ACCOUNT_SCHEMA = "id bigint, name string, sales double, discount double, state string"


@dataclass
class StateSales:
    """The narrower record: sales amount and state."""

    sales: T.DoubleType()
    state: str


def accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table under its declared schema; a table with other columns or types is refused."""
    return read_declared(spark, table_path(root, ACCOUNTS), ACCOUNT_SCHEMA)


def account_state_filter(spark: SparkSession, root: str, state: str = "CA") -> DataFrame:
    """Accounts whose state is exactly ``state`` ("CA" by default; "ca", " CA" and null do not match)."""
    return accounts(spark, root).where(F.col("state") == state)


ACCOUNT_STATE_FILTER_SQL = "SELECT id, name, sales, discount, state FROM accounts WHERE state = 'CA'"


def account_state_sales(spark: SparkSession, root: str, state: str = "CA") -> DataFrame:
    """sales and state of the accounts in ``state`` ("CA" by default), retyped strictly as ``StateSales`` records."""
    projected = accounts(spark, root).select("sales", "state").where(F.col("state") == state)
    return records.conform(projected, records.record_schema(StateSales))


ACCOUNT_STATE_SALES_SQL = "SELECT sales, state FROM accounts WHERE state = 'CA'"


def account_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per state: rows, distinct ids, total sales and average discount."""
    return accounts(spark, root).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("sales").alias("total_sales"),
        F.avg("discount").alias("average_discount"),
    )


ACCOUNT_STATE_TOTALS_SQL = """
SELECT state, count(*) AS n_rows, count(DISTINCT id) AS n_ids, sum(sales) AS total_sales,
       avg(discount) AS average_discount
FROM accounts GROUP BY state
"""


def account_register(spark: SparkSession, root: str, conflicts: str | None = None) -> DataFrame:
    """One row per customer id whose repeated rows agree; all distinct rows of the other ids go to ``conflicts``."""
    columns = ["id", "name", "sales", "discount", "state"]
    conflicts = conflicts or output_folder(spark, "account_conflicts", root)
    rows = read_table(spark, root, "accounts", columns).distinct()
    ids = rows.groupBy("id").agg(F.count("*").alias("n"), F.first(F.struct(*columns)).alias("account"))
    rows.join(ids.where("n > 1").select("id"), "id", "left_semi").write.mode("overwrite").parquet(conflicts)
    return ids.where("n = 1").select("account.*")


ACCOUNT_REGISTER_SQL = """WITH d AS (SELECT DISTINCT id, name, sales, discount, state FROM accounts)
SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
"""
