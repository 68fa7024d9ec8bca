"""Many small landed files packed into few large archive files, which later jobs read in their place.

Under the archive's folder, ``files`` holds the archive files, written once and never changed, and ``contents`` is a
published table that says which archive file holds each landed file. Readers follow the latest published table, so they
find every line once while another run writes, and after one that failed. The one archive file that is not full yet is
replaced by the next run; the replaced file stays for readers that still use the table before.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.feed import distinct_lines
from tidewater.operators.spread import dealt
from tidewater.plans.feed import feed_table
from tidewater.session import new_folder
from tidewater.sources import snapshots

# An archive file is full from so many lines; it takes up to twice as many, unless one landed file alone has more.
FULL_LINES = 100_000
# Landed files are packed in groups of about so many full archive files.
GROUP_FILES = 64

LINES = ["file_name", "modified_at", "line_no", "line"]
CONTENTS = "file_name string, n_lines long, archive string, archive_lines long"


def fill(sizes: pd.Series, full: int) -> list[int]:
    """Number the bins of items taken in order: a bin closes as soon as it holds ``full``. Only the last can hold less.

    An item of ``full`` or more gets a bin of its own, so that no bin of several items reaches twice ``full``.
    """
    bins, open_bin, held, n_bins = [], 0, 0, 1
    for size in sizes:
        if size >= full:
            bins.append(n_bins)
            n_bins += 1
            continue
        bins.append(open_bin)
        held += size
        if held >= full:
            open_bin, held, n_bins = n_bins, 0, n_bins + 1
    return bins


def _filled(items: DataFrame, group: str, full: int) -> DataFrame:
    """Add ``bin`` and ``bin_lines`` to items of ``n_lines``, filling bins within each ``group`` in the order of ``item``."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        rows["bin"] = fill(rows["n_lines"], full)
        rows["bin_lines"] = rows.groupby("bin")["n_lines"].transform("sum")
        return rows

    return items.groupBy(group).applyInPandas(pack, f"item string, n_lines long, {group} long, bin long, bin_lines long")


def assign(files: DataFrame, full: int, run: str, group_files: int = GROUP_FILES) -> DataFrame:
    """The archive file of each landed file (file_name, n_lines), as ``CONTENTS``.

    Groups of files fill archive files side by side. What each group has left over, less than a full archive file, is
    then packed as one item, so only one archive file in all can stay below ``full``.
    """
    lines = files.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0]
    n_groups = int(lines // (full * group_files)) + 1
    items = files.select(F.col("file_name").alias("item"), "n_lines", F.pmod(F.xxhash64("file_name"), F.lit(n_groups)).alias("part"))
    first = _filled(items, "part", full).withColumn("own", F.concat_ws("-", F.lit(run), "part", "bin"))
    left = first.where(F.col("bin_lines") < full).groupBy("own").agg(F.sum("n_lines").alias("n_lines"))
    joined = _filled(left.select(F.col("own").alias("item"), "n_lines", F.lit(0).cast("long").alias("whole")), "whole", full)
    joined = joined.select(F.col("item").alias("own"), F.concat_ws("-", F.lit(run), F.lit("rest"), "bin").alias("rest"), F.col("bin_lines").alias("rest_lines"))
    return first.join(joined, "own", "left").select(
        F.col("item").alias("file_name"), "n_lines", F.coalesce("rest", "own").alias("archive"), F.coalesce("rest_lines", "bin_lines").alias("archive_lines")
    )


def archive(lines: DataFrame, out: str, full: int = FULL_LINES) -> None:
    """Bring the archive in folder ``out`` up to date with ``lines`` (file_name, modified_at, line_no, line).

    Files that the archive has already are left where they are, except for those of the one archive file that is not
    full, which are packed again with the new ones. With no new file, nothing is written. A landed file never changes;
    once archived, it may go from ``lines``.
    """
    spark = lines.sparkSession
    try:
        contents = spark.read.schema(CONTENTS).parquet(snapshots.current(spark, out))
    except snapshots.NothingPublished:
        contents = spark.createDataFrame([], CONTENTS)
    n_rows = lines.count()
    landed = distinct_lines(lines.select("file_name", "line_no"), n_rows).groupBy("file_name").agg(F.count("*").alias("n_lines"))
    run = uuid.uuid4().hex

    def write(folder: str) -> None:
        full_now = F.col("archive_lines") >= full
        assign(new.unionByName(contents.where(~full_now).select("file_name", "n_lines")), full, run).write.parquet(f"{out}/plans/{run}")
        added = spark.read.schema(CONTENTS).parquet(f"{out}/plans/{run}")
        arrived = dealt(lines.select(*LINES), n_rows, "file_name")
        if not contents.isEmpty():
            arrived = arrived.join(new.select("file_name"), "file_name", "left_semi").unionByName(_stored(spark, out, contents.where(~full_now)).select(*LINES))
        packed = arrived.join(added.select("file_name", "archive"), "file_name")
        # All lines of an archive file reach one task, which removes repeats and writes it as one file.
        dealt(packed, n_rows, "archive").distinct().write.partitionBy("archive").parquet(f"{out}/files/run={run}")
        contents.where(full_now).unionByName(added).write.parquet(folder)

    new = landed.join(contents, "file_name", "left_anti").persist()  # a row per file, used by every step
    try:
        if not new.isEmpty():
            snapshots.publish(spark, out, write)
    finally:
        new.unpersist()


def _stored(spark: SparkSession, out: str, contents: DataFrame) -> DataFrame:
    """The lines of the archive files that ``contents`` names."""
    schema = "file_name string, modified_at timestamp, line_no int, line string, run string, archive string"
    files = spark.read.schema(schema).parquet(f"{out}/files")
    return files.join(contents.select("archive").distinct(), "archive", "left_semi").select("archive", *LINES)


def archived_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every archived line: archive, file_name, modified_at, line_no, line."""
    return _stored(spark, out, spark.read.schema(CONTENTS).parquet(snapshots.current(spark, out)))


def feed_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive all landed files of the feed and read the archive back."""
    out = out or new_folder(spark, "feed_archive")
    archive(feed_table(spark, root), out)
    return archived_lines(spark, out)
