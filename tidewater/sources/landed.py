"""Text files landed in a folder, read as feed lines (file_name, modified_at, line_no, line).

Spark cuts large files into blocks that tasks read side by side. A line's 1-based number in its file is its place
within its block plus the lines of the blocks before, so no task reads a file whole and files may have any size. Only a
line feed ends a line: a carriage return before it stays, and empty lines are lines. The file's modification time is its
arrival time. The same reader serves a static read and a file stream, where Spark picks up new files in
modification-time order, at most ``files_per_trigger`` per micro-batch.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The text source's one column, declared up front as a file stream requires.
LINE_SCHEMA = "value STRING"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(location: str) -> str:
    parsed = urlparse(location)
    return (parsed.path if parsed.scheme else location).rstrip("/")


def landed_lines(
    spark: SparkSession,
    folder: str,
    names_from: str | None = None,
    since_us: int | None = None,
    stream: bool = True,
    files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Lines of the files in ``folder``.

    ``file_name`` is each file's path relative to ``names_from`` (default: ``folder``). Files modified
    before ``since_us`` (epoch microseconds) are skipped: they were already in the folder when the feed
    started, and a fixed instant keeps that cutoff the same across restarts. A stream also skips files more
    than ``max_file_age`` older than the newest one it has seen; by default a century, so none.

    Lines of a stream have ``block`` in place of ``line_no``; ``number_lines`` numbers those of a micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").schema(LINE_SCHEMA).option("lineSep", "\n")
    if stream:
        reader = reader.option("maxFileAge", max_file_age)
    if stream and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    lines = reader.load(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    if since_us is not None:
        lines = lines.where(F.unix_micros("modified_at") >= F.lit(since_us))
    prefix = _path_part(names_from or folder) + "/"
    # Spark reports paths as URIs; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.regexp_replace("__path", _SCHEME, ""), F.lit("+"), F.lit("%2B")))
    file_name = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    lines = lines.select(file_name.alias("file_name"), "modified_at", "block", "line")
    return lines if stream else number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """``line_no`` in place of ``block``, for lines as Spark has read them from their files' blocks.

    A task reads a block's lines in order, so their row ids rise one by one. Only a row per block is added up by file.
    """
    read = lines.withColumn("__id", F.monotonically_increasing_id())
    blocks = read.groupBy("file_name", "block").agg(F.min("__id").alias("__first"), F.count("*").alias("__lines"))
    before = F.sum("__lines").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file_name", "block", (F.coalesce(before, F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    number = (F.col("__id") + F.col("__shift")).cast("int").alias("line_no")
    others = [c for c in lines.columns if c not in ("file_name", "modified_at", "block", "line")]
    return read.join(blocks, ["file_name", "block"]).select("file_name", "modified_at", number, "line", *others)


ROW_SCHEMA = "file_name string, modified_at timestamp, line_no int, line string"


def landed_rows(spark: SparkSession, folder: str, stream: bool = True, files_per_trigger: int | None = None, max_file_age: str = "36500d") -> DataFrame:
    """Feed lines that land as Parquet files with the columns of ``ROW_SCHEMA``, each line with its original file's
    name and arrival time to the microsecond."""
    if not stream:
        return spark.read.schema(ROW_SCHEMA).parquet(folder)
    reader = spark.readStream.schema(ROW_SCHEMA).option("maxFileAge", max_file_age)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)
