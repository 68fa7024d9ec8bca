"""Batch jobs over the feed table, ``feed_lines``: one row per line of a text file landed in the feed's
folder, with the file's arrival time. The same questions asked of the live folder are answered by the
jobs in ``tidewater.streaming``; these read the whole table at once.

The feed's stream starts at ``FEED_START``; files modified earlier were already in the folder and belong
to no tick. Tick k is second k after the start, and the feed covers ``FEED_TICKS`` ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.lines import CATEGORIES, format_line
from tidewater.operators import feed as ops
from tidewater.operators import keyed, ticks
from tidewater.operators.spread import dealt
from tidewater.session import output_folder
from tidewater.sources import snapshots
from tidewater.sources.tables import read_table

FEED_LINES = "feed_lines"
# The instant the feed's stream started, and how many one-second ticks it covers.
FEED_START = "2026-03-02T00:00:00+00:00"
FEED_TICKS = 3600
START_US = ticks.epoch_micros(FEED_START)
LAST_TICK = FEED_TICKS - 1


def feed_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_LINES, ["file_name", "modified_at", "line_no", "line"])


def feed_size(spark: SparkSession, root: str) -> int:
    """How many rows the table has, as its files' footers say."""
    return feed_table(spark, root).count()


def feed_new_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of files that arrived after the start, with their tick."""
    return ops.new_lines(feed_table(spark, root), START_US)


def feed_records(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Valid records of new lines, each line once: file_name, line_no, tick and ``fields`` (key, category, value, modified_at).

    Lines are parsed where they are read, so the exchange that removes repeats carries these columns, not the text.
    """
    lines = ops.arrived_since(feed_table(spark, root), START_US).withColumn("tick", ticks.tick_of("modified_at", START_US))
    return ops.distinct_lines(ops.valid(lines).select(*ops.LINE_ID, "tick", *fields), feed_size(spark, root))


def feed_new_line_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct new lines without their text (file_name, line_no, modified_at, tick), for counting."""
    return ops.new_line_ids(feed_table(spark, root), START_US)


# ---------------------------------------------------------------- whole-table parsing and audit


def parse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line of the table (pre-existing files included) parsed strictly; valid records only."""
    lines = read_table(spark, root, FEED_LINES, ["file_name", "line_no", "line"])
    return ops.distinct_lines(ops.valid(lines).select("file_name", "line_no", "key", "category", "value"), feed_size(spark, root))


# The strict line rules in DuckDB, shared by the expected-result SQL below.
_RULES_SQL = """
lines AS (SELECT DISTINCT file_name, line_no, line, modified_at FROM feed_lines),
split_lines AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lines),
checked AS (
  SELECT *, CASE WHEN len(f) <> 3 THEN 'arity'
                 WHEN f[2] NOT IN ('SMALL', 'MEDIUM', 'LARGE', 'HUGE') THEN 'category'
                 WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'value'
            END AS reason
  FROM split_lines),
records AS (
  SELECT *, f[1] AS key, f[2] AS category, TRY_CAST(f[3] AS INTEGER) AS value,
         CAST(floor((epoch_us(modified_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1000000) AS INTEGER) AS tick,
         modified_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AS is_new
  FROM checked)
"""

PARSE_LINES_SQL = f"""WITH {_RULES_SQL}
SELECT file_name, line_no, key, category, value FROM records WHERE reason IS NULL
"""


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct malformed line of the table, with the reason a strict parser refuses it."""
    lines = ops.distinct_lines(read_table(spark, root, FEED_LINES, ["file_name", "line_no", "line"]))
    return ops.rejected(lines).select("file_name", "line_no", "line", "reason")


REJECTED_LINES_SQL = f"""WITH {_RULES_SQL}
SELECT file_name, line_no, line, reason FROM records WHERE reason IS NOT NULL
"""


def feed_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: arrival, lines, valid and rejected lines, and whether it predates the stream."""
    lines = ops.parsed(ops.distinct_lines(feed_table(spark, root)))
    return lines.groupBy("file_name").agg(
        F.min("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        (F.min("modified_at") < F.timestamp_micros(F.lit(START_US))).alias("pre_existing"),
    )


FEED_FILE_SUMMARY_SQL = f"""WITH {_RULES_SQL}
SELECT file_name, min(modified_at) AS modified_at, count(*) AS n_lines,
       count_if(reason IS NULL) AS n_valid, count_if(reason IS NOT NULL) AS n_rejected,
       min(modified_at) < TIMESTAMPTZ '2026-03-02 00:00:00+00' AS pre_existing
FROM records GROUP BY file_name
"""

# ---------------------------------------------------------------- per-tick counts


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines per tick, valid or not."""
    return lines.groupBy("tick").agg(F.count(F.lit(1)).alias("n"))


def feed_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines per one-second tick, every tick reported (0 when none)."""
    return ticks.fill_ticks(spark, line_counts(feed_new_line_ids(spark, root)), FEED_TICKS, ["n"])


_TICKS_SQL = "ticks AS (SELECT CAST(range AS INTEGER) AS tick FROM range(3600))"

FEED_LINE_COUNT_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n FROM records WHERE is_new GROUP BY tick)
SELECT tick, coalesce(n, 0)::BIGINT AS n FROM ticks LEFT JOIN c USING (tick)
"""


def feed_medium_count(spark: SparkSession, root: str, category: str = "MEDIUM") -> DataFrame:
    """Valid records of one category per tick, every tick reported."""
    recs = feed_records(spark, root, "category").where(F.col("category") == category)
    return ticks.fill_ticks(spark, line_counts(recs), FEED_TICKS, ["n"])


FEED_MEDIUM_COUNT_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n FROM records WHERE is_new AND reason IS NULL AND category = 'MEDIUM' GROUP BY tick)
SELECT tick, coalesce(n, 0)::BIGINT AS n FROM ticks LEFT JOIN c USING (tick)
"""


def fan_out_counts(lines: DataFrame) -> DataFrame:
    """Per tick, in one aggregation: all lines, valid lines of the watched key, and the negative share."""
    p = ops.parsed(lines)
    ok = F.col("reason").isNull()
    return p.groupBy("tick").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok & (F.col("key") == ops.WATCHED_KEY)).alias("n_watched"),
        F.count_if(ok).alias("n_valid"),
        F.count_if(ok & (F.col("value") < 0)).alias("n_negative"),
    )


def finish_fan_out(spark: SparkSession, per_tick: DataFrame, n_ticks: int = FEED_TICKS, start_us: int = START_US) -> DataFrame:
    """Every tick with its batch time, line and watched counts, and the negative share of valid records."""
    filled = ticks.fill_ticks(spark, per_tick, n_ticks, ["n_lines", "n_watched", "n_valid", "n_negative"])
    return filled.select(
        "tick",
        ticks.batch_time("tick", start_us).alias("batch_time"),
        "n_lines",
        "n_watched",
        F.when(F.col("n_valid") > 0, F.col("n_negative").cast("double") / F.col("n_valid")).alias("negative_fraction"),
    )


def feed_fan_out_table(spark: SparkSession, root: str) -> DataFrame:
    """Per tick: batch time, lines, watched-key records and negative share, from one read of the table."""
    return finish_fan_out(spark, fan_out_counts(feed_new_lines(spark, root)))


FEED_FAN_OUT_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n_lines,
             count_if(reason IS NULL AND key = 'Key_40') AS n_watched,
             count_if(reason IS NULL) AS n_valid, count_if(reason IS NULL AND value < 0) AS n_neg
      FROM records WHERE is_new GROUP BY tick)
SELECT tick, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_seconds(tick + 1) AS batch_time,
       coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_watched, 0)::BIGINT AS n_watched,
       CASE WHEN n_valid > 0 THEN n_neg::DOUBLE / n_valid END AS negative_fraction
FROM ticks LEFT JOIN c USING (tick)
"""


def feed_category_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per tick and category; no row for a zero count."""
    return feed_records(spark, root, "category").groupBy("tick", "category").agg(F.count(F.lit(1)).alias("n"))


FEED_CATEGORY_COUNT_SQL = f"""WITH {_RULES_SQL}
SELECT tick, category, count(*) AS n FROM records WHERE is_new AND reason IS NULL GROUP BY tick, category
"""


def sliding_counts(spark: SparkSession, per_tick: DataFrame, n_ticks: int, specs: tuple[tuple[int, int], ...] = ((3, 1), (5, 2))) -> DataFrame:
    """Per tick, the lines of each (length, slide) window that ends there, as total_<length>: 0 for an empty window, null
    where none ends. ``per_tick`` counts every line once; windows only add up its ``n``."""
    out = ticks.tick_range(spark, n_ticks)
    for length, slide in specs:
        name = f"total_{length}"
        totals = ticks.window_totals(per_tick, ["n"], length, slide, n_ticks - 1).withColumnRenamed("n", name)
        ends_here = (F.col("tick") + 1) % slide == 0
        out = out.join(totals, "tick", "left").withColumn(name, F.when(ends_here, F.coalesce(name, F.lit(0))).cast("long"))
    return out


def feed_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line counts over 3-second windows every second and 5-second windows every 2 seconds."""
    return sliding_counts(spark, line_counts(feed_new_line_ids(spark, root)), FEED_TICKS)


FEED_WINDOW_COUNTS_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n FROM records WHERE is_new GROUP BY tick),
f AS (SELECT tick, coalesce(n, 0) AS n FROM ticks LEFT JOIN c USING (tick))
SELECT tick, (sum(n) OVER (ORDER BY tick ROWS 2 PRECEDING))::BIGINT AS total_3,
       CASE WHEN (tick + 1) % 2 = 0 THEN (sum(n) OVER (ORDER BY tick ROWS 4 PRECEDING))::BIGINT END AS total_5
FROM f
"""


def feed_running_total_table(spark: SparkSession, root: str) -> DataFrame:
    """Lines per tick and the running total since the start (every tick reported)."""
    filled = ticks.fill_ticks(spark, line_counts(feed_new_line_ids(spark, root)), FEED_TICKS, ["n"])
    return ticks.running_sum(filled, "n", "total")


FEED_RUNNING_TOTAL_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n FROM records WHERE is_new GROUP BY tick),
f AS (SELECT tick, coalesce(n, 0)::BIGINT AS n FROM ticks LEFT JOIN c USING (tick))
SELECT tick, n, (sum(n) OVER (ORDER BY tick))::BIGINT AS total FROM f
"""



def feed_tick_value_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per tick with a valid record: n, min, max, sum and average of the values."""
    return feed_records(spark, root, "value").groupBy("tick").agg(*ops.value_stats())


FEED_TICK_VALUE_STATS_SQL = f"""WITH {_RULES_SQL}
SELECT tick, count(*) AS n, min(value) AS min_value, max(value) AS max_value, sum(value)::BIGINT AS total,
       sum(value)::DOUBLE / count(*) AS average
FROM records WHERE is_new AND reason IS NULL GROUP BY tick
"""


def feed_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per category: n, min, max, sum and average of the valid values of the whole feed."""
    return feed_records(spark, root, "category", "value").groupBy("category").agg(*ops.value_stats())


FEED_CATEGORY_STATS_SQL = f"""WITH {_RULES_SQL}
SELECT category, count(*) AS n, min(value) AS min_value, max(value) AS max_value, sum(value)::BIGINT AS total,
       sum(value)::DOUBLE / count(*) AS average
FROM records WHERE is_new AND reason IS NULL GROUP BY category
"""


def feed_key_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per item key: n, min, max, sum, average and the value of its last record in record order."""
    return feed_records(spark, root, "modified_at", "key", "value").groupBy("key").agg(
        *ops.value_stats(), ops.last_in_record_order("value").alias("last_value")
    )


FEED_KEY_STATS_SQL = f"""WITH {_RULES_SQL}
SELECT key, count(*) AS n, min(value) AS min_value, max(value) AS max_value, sum(value)::BIGINT AS total,
       sum(value)::DOUBLE / count(*) AS average,
       arg_max(value, (modified_at, file_name, line_no)) AS last_value
FROM records WHERE is_new AND reason IS NULL GROUP BY key
"""


def feed_key_count_per_tick(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per tick and item key."""
    return dealt(feed_records(spark, root, "key").select("tick", "key"), feed_size(spark, root), "tick", "key").groupBy("tick", "key").agg(F.count(F.lit(1)).alias("n"))


FEED_KEY_COUNT_PER_TICK_SQL = f"""WITH {_RULES_SQL}
SELECT tick, key, count(*) AS n FROM records WHERE is_new AND reason IS NULL GROUP BY tick, key
"""


def feed_distinct_keys_per_tick(spark: SparkSession, root: str) -> DataFrame:
    """Distinct item keys among the valid records of each tick."""
    return feed_records(spark, root, "key").groupBy("tick").agg(F.count_distinct("key").alias("n_keys"))


FEED_DISTINCT_KEYS_PER_TICK_SQL = f"""WITH {_RULES_SQL}
SELECT tick, count(DISTINCT key) AS n_keys FROM records WHERE is_new AND reason IS NULL GROUP BY tick
"""

# Relative standard deviation asked of the HyperLogLog++ sketch; 5% error is five of these.
APPROX_RSD = 0.01


def feed_distinct_keys_approx(spark: SparkSession, root: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct item keys per tick, plus a row with tick null for the whole feed.

    One rollup computes both levels from mergeable sketches, so no exact distinct set is ever built.
    """
    recs = feed_records(spark, root, "key")
    return recs.rollup("tick").agg(F.approx_count_distinct("key", rsd).cast("double").alias("n_keys"))


def feed_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines per tick and reason."""
    lines = ops.arrived_since(feed_table(spark, root), START_US).withColumn("tick", ticks.tick_of("modified_at", START_US))
    return ops.distinct_lines(ops.rejected(lines).select(*ops.LINE_ID, "tick", "reason"), feed_size(spark, root)).groupBy("tick", "reason").agg(F.count(F.lit(1)).alias("n"))


FEED_REJECT_COUNTS_SQL = f"""WITH {_RULES_SQL}
SELECT tick, reason, count(*) AS n FROM records WHERE is_new AND reason IS NOT NULL GROUP BY tick, reason
"""

# ---------------------------------------------------------------- sliding windows


def feed_category_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per category over 5-second windows sliding every 2 seconds."""
    per = feed_records(spark, root, "category").groupBy("tick", "category").agg(F.count(F.lit(1)).alias("n"))
    return ticks.window_totals(per, ["n"], 5, 2, LAST_TICK, ["category"]).select("tick", "category", "n")


FEED_CATEGORY_WINDOW_COUNTS_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, category, count(*) AS n FROM records WHERE is_new AND reason IS NULL GROUP BY tick, category)
SELECT t.tick, c.category, sum(c.n)::BIGINT AS n
FROM ticks t JOIN c ON c.tick BETWEEN t.tick - 4 AND t.tick
WHERE (t.tick + 1) % 2 = 0 GROUP BY t.tick, c.category
"""


def feed_negative_share_window(spark: SparkSession, root: str) -> DataFrame:
    """Share of negative values among valid records over 3-second windows sliding every second."""
    recs = feed_records(spark, root, "value")
    per = recs.groupBy("tick").agg(F.count(F.lit(1)).alias("n_valid"), F.count_if(F.col("value") < 0).alias("n_negative"))
    win = ticks.window_totals(per, ["n_valid", "n_negative"], 3, 1, LAST_TICK)
    filled = ticks.fill_ticks(spark, win, FEED_TICKS, ["n_valid", "n_negative"])
    return filled.select(
        "tick", "n_valid", F.when(F.col("n_valid") > 0, F.col("n_negative").cast("double") / F.col("n_valid")).alias("negative_fraction")
    )


FEED_NEGATIVE_SHARE_WINDOW_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n, count_if(value < 0) AS neg FROM records WHERE is_new AND reason IS NULL GROUP BY tick),
w AS (SELECT t.tick, sum(c.n) AS n, sum(c.neg) AS neg FROM ticks t LEFT JOIN c ON c.tick BETWEEN t.tick - 2 AND t.tick GROUP BY t.tick)
SELECT tick, coalesce(n, 0)::BIGINT AS n_valid, CASE WHEN n > 0 THEN neg::DOUBLE / n END AS negative_fraction FROM w
"""


def feed_key_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per item key over 3-second windows sliding every second.

    Records are first counted per (tick, key), so a window sums at most three counts per key. The counts of a key, one
    per tick at most, meet in one task, which adds up all its windows.
    """
    per = dealt(feed_key_count_per_tick(spark, root), 3 * feed_size(spark, root), "key")
    return ticks.window_totals(per, ["n"], 3, 1, LAST_TICK, ["key"]).select("tick", "key", "n")


FEED_KEY_WINDOW_COUNTS_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, key, count(*) AS n FROM records WHERE is_new AND reason IS NULL GROUP BY tick, key)
SELECT t.tick, c.key, sum(c.n)::BIGINT AS n
FROM ticks t JOIN c ON c.tick BETWEEN t.tick - 2 AND t.tick GROUP BY t.tick, c.key
"""


def feed_watch_key_windows(spark: SparkSession, root: str, key: str = ops.WATCHED_KEY) -> DataFrame:
    """Valid records of the watched key over 5-second windows every 2 seconds (0 when none)."""
    recs = feed_records(spark, root, "key").where(F.col("key") == key)
    win = ticks.window_totals(line_counts(recs), ["n"], 5, 2, LAST_TICK)
    ends = ticks.tick_range(spark, FEED_TICKS).where((F.col("tick") + 1) % 2 == 0)
    return ends.join(win, "tick", "left").select("tick", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


FEED_WATCH_KEY_WINDOWS_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
c AS (SELECT tick, count(*) AS n FROM records WHERE is_new AND reason IS NULL AND key = 'Key_40' GROUP BY tick)
SELECT t.tick, coalesce(sum(c.n), 0)::BIGINT AS n
FROM ticks t LEFT JOIN c ON c.tick BETWEEN t.tick - 4 AND t.tick
WHERE (t.tick + 1) % 2 = 0 GROUP BY t.tick
"""


def stream_window_rows_table(spark: SparkSession, root: str) -> DataFrame:
    """Every line once for each 3-second window (sliding every second) that holds it."""
    lines = feed_new_lines(spark, root)
    return lines.select(
        F.explode(ticks.window_ends("tick", 3, 1, LAST_TICK)).alias("window_end"), "file_name", "line_no", "line"
    )


STREAM_WINDOW_ROWS_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL}
SELECT t.tick AS window_end, r.file_name, r.line_no, r.line
FROM ticks t JOIN records r ON r.is_new AND r.tick BETWEEN t.tick - 2 AND t.tick
"""

# ---------------------------------------------------------------- running state over ticks


def running_peak(recs: DataFrame, group: str) -> DataFrame:
    """Per (tick, group) with records: the highest value of the group in ticks up to that tick.

    The maximum is taken per (tick, group) first, so the running window per group runs over at most one
    row per tick, however many records a group has.
    """
    per = recs.groupBy("tick", group).agg(F.max("value").alias("__max"))
    w = Window.partitionBy(group).orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("tick", group, F.max("__max").over(w).alias("peak"))


def feed_key_running_peak_table(spark: SparkSession, root: str) -> DataFrame:
    return running_peak(feed_records(spark, root, "key", "value"), "key")


FEED_KEY_RUNNING_PEAK_SQL = f"""WITH {_RULES_SQL},
c AS (SELECT tick, key, max(value) AS m FROM records WHERE is_new AND reason IS NULL GROUP BY tick, key)
SELECT tick, key, max(m) OVER (PARTITION BY key ORDER BY tick) AS peak FROM c
"""


def stream_custom_state_table(spark: SparkSession, root: str) -> DataFrame:
    return running_peak(feed_records(spark, root, "category", "value"), "category")


STREAM_CUSTOM_STATE_SQL = f"""WITH {_RULES_SQL},
c AS (SELECT tick, category, max(value) AS m FROM records WHERE is_new AND reason IS NULL GROUP BY tick, category)
SELECT tick, category, max(m) OVER (PARTITION BY category ORDER BY tick) AS peak FROM c
"""


def category_grid(spark: SparkSession, n_ticks: int = FEED_TICKS) -> DataFrame:
    """Every (tick, category) pair: a fixed n_ticks x 4 grid."""
    cats = spark.createDataFrame([(c,) for c in CATEGORIES], "category string")
    return ticks.tick_range(spark, n_ticks).crossJoin(F.broadcast(cats))


def tick_category_running(spark: SparkSession, per_tick_category: DataFrame, n_ticks: int = FEED_TICKS) -> DataFrame:
    """Running count per category at the end of every tick, from per-(tick, category) counts.

    The grid is ticks x the four categories, so the window per category covers a fixed number of rows.
    """
    grid = category_grid(spark, n_ticks).join(per_tick_category, ["tick", "category"], "left")
    grid = grid.select("tick", "category", F.coalesce("n", F.lit(0)).alias("n"))
    return ticks.running_sum(grid, "n", "total", ["category"]).select("tick", "category", "total")


def feed_tick_category_running_table(spark: SparkSession, root: str) -> DataFrame:
    per = feed_records(spark, root, "category").groupBy("tick", "category").agg(F.count(F.lit(1)).alias("n"))
    return tick_category_running(spark, per)


FEED_TICK_CATEGORY_RUNNING_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
cats AS (SELECT unnest(['SMALL', 'MEDIUM', 'LARGE', 'HUGE']) AS category),
c AS (SELECT tick, category, count(*) AS n FROM records WHERE is_new AND reason IS NULL GROUP BY tick, category),
g AS (SELECT t.tick, k.category, coalesce(c.n, 0) AS n FROM ticks t CROSS JOIN cats k LEFT JOIN c USING (tick, category))
SELECT tick, category, (sum(n) OVER (PARTITION BY category ORDER BY tick))::BIGINT AS total FROM g
"""


def first_seen(first_ticks: DataFrame, n_ticks: int = FEED_TICKS) -> DataFrame:
    """From one row per key with its ``first_tick``: keys new in each tick and keys seen so far."""
    spark = first_ticks.sparkSession
    per = first_ticks.groupBy(F.col("first_tick").alias("tick")).agg(F.count(F.lit(1)).alias("n_new"))
    filled = ticks.fill_ticks(spark, per, n_ticks, ["n_new"])
    return ticks.running_sum(filled, "n_new", "n_seen")


def feed_first_seen_keys_table(spark: SparkSession, root: str) -> DataFrame:
    keys = feed_records(spark, root, "key").groupBy("key").agg(F.min("tick").alias("first_tick"))
    return first_seen(keys)


FEED_FIRST_SEEN_KEYS_SQL = f"""WITH {_RULES_SQL}, {_TICKS_SQL},
k AS (SELECT key, min(tick) AS first_tick FROM records WHERE is_new AND reason IS NULL GROUP BY key),
c AS (SELECT first_tick AS tick, count(*) AS n_new FROM k GROUP BY first_tick),
f AS (SELECT tick, coalesce(n_new, 0)::BIGINT AS n_new FROM ticks LEFT JOIN c USING (tick))
SELECT tick, n_new, (sum(n_new) OVER (ORDER BY tick))::BIGINT AS n_seen FROM f
"""


def key_latest(recs: DataFrame) -> DataFrame:
    """The last valid record of every key in record order."""
    latest = recs.groupBy("key").agg(
        ops.last_in_record_order(F.struct("value", "tick", "file_name", "line_no")).alias("r")
    )
    return latest.select("key", "r.value", "r.tick", "r.file_name", "r.line_no")


def feed_key_latest_table(spark: SparkSession, root: str) -> DataFrame:
    return key_latest(feed_records(spark, root, "modified_at", "key", "value"))


FEED_KEY_LATEST_SQL = f"""WITH {_RULES_SQL}
SELECT key, arg_max(value, (modified_at, file_name, line_no)) AS value,
       arg_max(tick, (modified_at, file_name, line_no)) AS tick,
       arg_max(file_name, (modified_at, file_name, line_no)) AS file_name,
       arg_max(line_no, (modified_at, file_name, line_no)) AS line_no
FROM records WHERE is_new AND reason IS NULL GROUP BY key
"""

# ---------------------------------------------------------------- per-record output


def stream_watch_key_table(spark: SparkSession, root: str, key: str = ops.WATCHED_KEY) -> DataFrame:
    """Every valid record of the watched key (exact text)."""
    recs = feed_records(spark, root, "key", "value").where(F.col("key") == key)
    return recs.select("tick", "file_name", "line_no", "value")


STREAM_WATCH_KEY_SQL = f"""WITH {_RULES_SQL}
SELECT tick, file_name, line_no, value FROM records WHERE is_new AND reason IS NULL AND key = 'Key_40'
"""



STREAM_NEW_FILES_SQL = f"""WITH {_RULES_SQL}
SELECT file_name, min(tick) AS tick, count(*) AS n_lines FROM records WHERE is_new GROUP BY file_name
"""



PUBLISH_FEED_SQL = f"""WITH {_RULES_SQL}
SELECT tick, concat(key, ',', category, ',', CAST(value AS VARCHAR)) AS line FROM records WHERE is_new AND reason IS NULL
"""


def stream_new_files_table(spark: SparkSession, root: str) -> DataFrame:
    """Files that arrived after the start: tick and number of distinct lines."""
    return feed_new_line_ids(spark, root).groupBy("file_name").agg(
        F.min("tick").alias("tick"), F.count(F.lit(1)).alias("n_lines")
    )


def publish(valid_records: DataFrame, out: str) -> DataFrame:
    """Write valid records as canonical ``key,CATEGORY,value`` text, one folder per tick.

    Spark's commit protocol moves each finished file into place, so readers never see a partial file. A publication is a
    new version of the folder, which takes the place of the one before when all its ticks are complete. Lines end in a
    line feed alone, which keeps a carriage return within a key part of its line.
    """
    # Rebalanced by tick: one writer per tick folder (without it every task would write a file into
    # every folder), with adaptive execution splitting an oversized tick over several writers.
    lines = valid_records.hint("rebalance", "tick").select("tick", format_line("key", "category", "value").alias("value"))
    spark = valid_records.sparkSession
    out = snapshots.publish(spark, out, lines.write.option("lineSep", "\n").partitionBy("tick").text)
    return spark.read.schema("value string, tick int").option("lineSep", "\n").text(out).select("tick", F.col("value").alias("line"))


def publish_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid new records written back as canonical text lines under ``out/tick=<k>/``, then read back."""
    out = out or output_folder(spark, "publish_feed", root)
    return publish(feed_records(spark, root, "key", "category", "value"), out)


def category_keyed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every valid new record keyed by its category, the record kept whole (flattened beside its key)."""
    recs = feed_records(spark, root, "key", "category", "value").select("tick", "file_name", "line_no", "key", "category", "value")
    return keyed.key_by(recs, "category").select("group_key", "record.*")


CATEGORY_KEYED_RECORDS_SQL = f"""WITH {_RULES_SQL}
SELECT category AS group_key, tick, file_name, line_no, key, category, value FROM records WHERE is_new AND reason IS NULL
"""


# ---------------------------------------------------------------- nested profiles and repeated files


def feed_key_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per item key: its latest record as a struct, counts by category as a map, and by tick as an array.

    Records are first reduced to a row per key, tick and category, which bounds what a hot key gathers.
    """
    record = F.struct("modified_at", "file_name", "line_no", "tick", "category", "value")
    cells = feed_records(spark, root, "modified_at", "key", "category", "value").groupBy("key", "tick", "category").agg(F.count("*").alias("n"), F.max(record).alias("last"))
    latest = cells.groupBy("key").agg(F.max("last").alias("last")).select("key", F.struct("last.tick", "last.category", "last.value").alias("latest"))
    categories = cells.groupBy("key", "category").agg(F.sum("n").alias("n")).groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("by_category"))
    active = cells.groupBy("key", "tick").agg(F.sum("n").alias("n")).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("tick", "n"))).alias("by_tick"))
    return latest.join(categories, "key").join(active, "key")


def file_contents(lines: DataFrame, range_lines: int = 4096) -> DataFrame:
    """Per file: a digest of its numbered lines, its first modified_at and its number of lines. Repeated listings of a
    line count once.

    Lines are hashed one by one, then by ranges of ``range_lines`` line numbers, then by file, so that no task
    gathers a large file's text. The text is exchanged once, by these ranges.
    """
    digest = lambda *columns: F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(*columns)))), 256).alias("content")
    ranges = lines.select("file_name", "modified_at", "line_no", "line", F.floor(F.col("line_no") / range_lines).alias("part"))
    once = dealt(ranges, lines.count(), "file_name", "part").distinct()
    hashed = once.withColumn("line", F.sha2("line", 256))
    parts = hashed.groupBy("file_name", "part").agg(digest("line_no", "line"), F.min("modified_at").alias("modified_at"), F.count("*").alias("n_lines"))
    return parts.groupBy("file_name").agg(digest("part", "content"), F.min("modified_at").alias("modified_at"), F.sum("n_lines").alias("n_lines"))


def sent_again(files: DataFrame) -> DataFrame:
    """Those of ``files`` (see ``file_contents``) that repeat a whole earlier file, with the first such file."""
    originals = files.groupBy("content").agg(F.min(F.struct("modified_at", "file_name")).alias("original"), F.count("*").alias("copies"))
    again = files.join(originals.where("copies > 1"), "content").where("file_name != original.file_name")
    return again.select("file_name", F.col("original.file_name").alias("original_file"), "n_lines")


def feed_relanded_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose lines repeat a whole earlier file under another name, with the first such file."""
    return sent_again(file_contents(feed_table(spark, root)))


FEED_RELANDED_FILES_SQL = """WITH lines AS (SELECT DISTINCT file_name, modified_at, line_no, line FROM feed_lines),
files AS (SELECT file_name, min(modified_at) AS m, count(*) AS n_lines, list((line_no, line) ORDER BY line_no) AS content FROM lines GROUP BY file_name),
ranked AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY m, file_name) AS original_file FROM files)
SELECT file_name, original_file, n_lines FROM ranked WHERE file_name <> original_file
"""


FEED_KEY_CATEGORY_HISTORY_SQL = f"""WITH {_RULES_SQL},
settings AS (SELECT key, modified_at, arg_max(category, (file_name, line_no)) AS category FROM records WHERE is_new AND reason IS NULL GROUP BY key, modified_at),
compared AS (SELECT *, lag(category) OVER (PARTITION BY key ORDER BY modified_at) AS before FROM settings)
SELECT key, category, modified_at AS valid_from, lead(modified_at) OVER (PARTITION BY key ORDER BY modified_at) AS valid_to
FROM compared WHERE before IS DISTINCT FROM category
"""
