"""Closing the feed: a statement that accounts for every line and is published as a whole.

Files that were sent again under another name add nothing, and lines that a strict parser refuses are set aside. A
version of the statement's folder holds

* ``statement``: number and sum of values per item key and category,
* ``resends``: each file sent again, with its original,
* ``quarantine``: refused lines of the other files, with file, line number and reason,
* ``files``: every file with a digest of its content and its number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import feed as ops
from tidewater.plans import feed
from tidewater.session import output_folder
from tidewater.sources import snapshots


class LinesUnaccounted(RuntimeError):
    """Counted, refused and resent lines don't add up to all lines."""


def check_balance(all_lines: int, counted: int, quarantined: int, resent: int) -> None:
    if counted + quarantined + resent != all_lines:
        raise LinesUnaccounted(f"{counted} counted, {quarantined} quarantined and {resent} resent of {all_lines} lines")


def close_feed(lines: DataFrame, out: str) -> str:
    """Write the statement of ``lines`` (file_name, modified_at, line_no, line) as a new version of folder ``out``;
    returns its path.

    Lines are parsed where they are read: valid ones travel as fields and only refused ones as text. The totals are
    checked on what was written. If they don't add up, or the run fails, readers keep the statement before.
    """
    spark = lines.sparkSession
    n_rows = lines.count()

    def write(folder: str) -> None:
        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        files = stored(feed.file_contents(lines), "files")
        resends = stored(feed.sent_again(files), "resends")
        first_sent = lambda parsed, *fields: ops.distinct_lines(parsed.select(*ops.LINE_ID, *fields), n_rows).join(resends.select("file_name"), "file_name", "left_anti")
        quarantine = stored(first_sent(ops.rejected(lines), "line", "reason"), "quarantine")
        totals = first_sent(ops.valid(lines), "key", "category", "value").groupBy("key", "category")
        statement = stored(totals.agg(F.count("*").alias("n"), F.sum(F.col("value").cast("long")).alias("total")), "statement")
        total = lambda df, column: df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
        check_balance(total(files, "n_lines"), total(statement, "n"), quarantine.count(), total(resends, "n_lines"))

    return snapshots.publish(spark, out, write)


def feed_statement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Close the feed and read the published statement: key, category, n, total."""
    out = out or output_folder(spark, "feed_statement", root)
    close_feed(feed.feed_table(spark, root), out)
    return spark.read.parquet(f"{snapshots.current(spark, out)}/statement")


FEED_STATEMENT_SQL = f"""WITH {feed._RULES_SQL}, resends AS ({feed.FEED_RELANDED_FILES_SQL})
SELECT key, category, count(*) AS n, sum(value)::BIGINT AS total
FROM records WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM resends) GROUP BY key, category
"""
