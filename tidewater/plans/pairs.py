"""Jobs over the pair log: an ordered log of (ord, key, value) pairs with skewed keys.

The sequence jobs treat the log as a sequence ordered by ``ord``; the keyed jobs reduce, fold and
combine values per key, with keys compared as exact text (' 7', '07' and '7' differ) and null keys
forming one group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import user
from tidewater.operators import keyed, sequences
from tidewater.session import output_folder
from tidewater.sources import snapshots
from tidewater.sources.row_callback import RowCallback, call_for_each
from tidewater.sources.tables import read_table

PAIR_LOG = "pair_log"
N_SLICES = 4


def pair_log(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, PAIR_LOG, columns)


def sequence_slices(spark: SparkSession, root: str) -> DataFrame:
    """Each row of the log with the contiguous slice (of four) its position falls in."""
    return sequences.with_slices(pair_log(spark, root, ["ord", "value"]), "ord", N_SLICES).select("ord", "value", "slice")


SEQUENCE_SLICES_SQL = """
SELECT ord, value, CAST((row_number() OVER (ORDER BY ord) * 4 - 1) // count(*) OVER () AS INT) AS slice
FROM pair_log
"""


def sequence_report(spark: SparkSession, root: str) -> DataFrame:
    """Per slice of four: its size and its non-null values as text, each followed by a space."""
    return sequences.slice_report(pair_log(spark, root, ["ord", "value"]), "ord", "value", N_SLICES)


SEQUENCE_REPORT_SQL = """
WITH s AS (
  SELECT ord, value, CAST((row_number() OVER (ORDER BY ord) * 4 - 1) // count(*) OVER () AS INT) AS slice
  FROM pair_log),
slices AS (SELECT CAST(range AS INT) AS slice FROM range(4))
SELECT slices.slice, count(s.ord)::BIGINT AS n_rows,
       coalesce(string_agg(CAST(s.value AS VARCHAR) || ' ', '' ORDER BY s.ord), '') AS joined
FROM slices LEFT JOIN s USING (slice) GROUP BY slices.slice
"""


def scale_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value divided by ten as a double, rows sorted by ord."""
    df = pair_log(spark, root, ["ord", "value"])
    return sequences.ordered_rows(df.select("ord", sequences.scale("value", 10).alias("scaled")), "ord")


SCALE_VALUES_SQL = "SELECT ord, value::DOUBLE / 10 AS scaled FROM pair_log ORDER BY ord"


def leading_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the log by ord (20 by default)."""
    return sequences.leading_rows(pair_log(spark, root, ["ord", "key", "value"]), "ord", n)


LEADING_ROWS_SQL = "SELECT ord, key, value FROM pair_log ORDER BY ord LIMIT 20"


def row_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every row to ``out`` in parallel, then read the folder back.

    Each task writes its own part files and the job commits them together, so every row lands exactly once whatever order
    the tasks run in. A rerun is a new version of the folder, which replaces the one before only when it is complete.
    """
    out = out or output_folder(spark, "row_sink", root)
    rows = pair_log(spark, root, ["ord", "key", "value"])
    return spark.read.schema(rows.schema).parquet(snapshots.publish(spark, out, rows.write.parquet))


ROW_SINK_SQL = "SELECT ord, key, value FROM pair_log"


def print_value(row: Row, write: Callable[[str], None]) -> None:
    """Write a row's value in plain decimal, or null."""
    write("null" if row.value is None else str(row.value))


def row_callback(spark: SparkSession, root: str, callback: RowCallback = print_value, out: str | None = None) -> DataFrame:
    """Hand every row to ``callback``, which runs in parallel and writes any number of texts for it; by default its value."""
    out = out or output_folder(spark, "row_callback", root)
    return call_for_each(pair_log(spark, root, ["ord", "key", "value"]), callback, "ord", out)


ROW_CALLBACK_SQL = "SELECT ord, coalesce(CAST(value AS VARCHAR), 'null') AS printed FROM pair_log"


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows in the log, nulls included."""
    return pair_log(spark, root, ["ord"]).agg(F.count(F.lit(1)).alias("n"))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM pair_log"


def pair_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per key: last value by ord, min, exact product (null beyond 64 bits), sum, count and average."""
    return keyed.key_summary(pair_log(spark, root, ["ord", "key", "value"]), "key", "value", "ord")


PAIR_KEY_SUMMARY_SQL = """
WITH g AS (
  SELECT key,
         arg_max(value, ord) FILTER (WHERE value IS NOT NULL) AS last_value,
         min(value) AS min_value,
         count_if(value = 0) AS zeros,
         list_reduce(list(value::HUGEINT) FILTER (WHERE value IS NOT NULL),
                     lambda a, b: CASE WHEN abs(a) > 9223372036854775808 THEN a ELSE a * b END) AS p,
         sum(value)::BIGINT AS total,
         count(value) AS n
  FROM pair_log GROUP BY key)
SELECT key, last_value, min_value,
       CASE WHEN n = 0 THEN NULL WHEN zeros > 0 THEN 0
            WHEN p BETWEEN -9223372036854775808 AND 9223372036854775807 THEN p::BIGINT END AS value_product,
       total, n, CASE WHEN n > 0 THEN total::DOUBLE / n END AS average
FROM g
"""


def pair_key_average_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per-key average computed by mapping whole (key, (sum, count)) pairs in one projection; it equals the
    average of ``pair_key_summary``, which maps only the values."""
    return keyed.map_pairs_average(pair_log(spark, root, ["key", "value"]), "key", "value")


PAIR_KEY_AVERAGE_PAIRS_SQL = """
SELECT key, CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS average
FROM pair_log GROUP BY key
"""


def key_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per-key minimum as lookup maps, one map per bucket of keys sharing their last character."""
    df = pair_log(spark, root, ["key", "value"])
    bucket = F.substring(F.col("key"), -1, 1)
    out = keyed.key_maps(df, "key", "value", bucket)
    # Entries sorted by key, so equal inputs always give equal maps.
    return out.select("bucket", F.map_from_entries(F.array_sort(F.map_entries("lookup"))).alias("lookup"))


KEY_MAPS_SQL = """
WITH m AS (SELECT key, min(value) AS v FROM pair_log WHERE key IS NOT NULL GROUP BY key)
SELECT right(key, 1) AS bucket, map(list(key ORDER BY key), list(v ORDER BY key)) AS lookup
FROM m GROUP BY right(key, 1)
"""


def tenth(v):
    """Example user function: a value divided by ten as a float."""
    return v / 10


def custom_map(spark: SparkSession, root: str, fn=tenth) -> DataFrame:
    """Apply a user function to every value (null stays null); the default divides by ten."""
    df = pair_log(spark, root, ["ord", "value"])
    return user.map_values(df, "value", fn, "double", "mapped").select("ord", "mapped")


CUSTOM_MAP_SQL = "SELECT ord, value::DOUBLE / 10 AS mapped FROM pair_log"


def custom_key_reduce(spark: SparkSession, root: str, fn=min) -> DataFrame:
    """Reduce each key's values with a user function (associative and commutative); default ``min``."""
    return user.reduce_by_key(pair_log(spark, root, ["key", "value"]), "key", "value", fn, "int", "value")


CUSTOM_KEY_REDUCE_SQL = "SELECT key, min(value) AS value FROM pair_log GROUP BY key"


def _start_sum_count(v):
    return (v, 1)


def _add_sum_count(c, v):
    return (c[0] + v, c[1] + 1)


def _merge_sum_count(a, b):
    return (a[0] + b[0], a[1] + b[1])


def custom_key_combine(spark: SparkSession, root: str, create=_start_sum_count, add=_add_sum_count, merge=_merge_sum_count) -> DataFrame:
    """Aggregate each key's values with user create/add/merge functions; by default (sum, count),
    finished into an average."""
    combined = user.combine_by_key(pair_log(spark, root, ["key", "value"]), "key", "value", create, add, merge, "total bigint, n bigint")
    return combined.where(F.col("n").isNotNull()).select(
        "key", "total", "n", keyed.average_of("total", "n").alias("average")
    )


CUSTOM_KEY_COMBINE_SQL = """
SELECT key, sum(value)::BIGINT AS total, count(value) AS n, sum(value)::DOUBLE / count(value) AS average
FROM pair_log GROUP BY key HAVING count(value) > 0
"""
