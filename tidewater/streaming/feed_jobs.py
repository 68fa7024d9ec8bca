"""Stream jobs over a feed folder: text files of ``key,CATEGORY,value`` lines that land over time.

Every job reads the folder with ``FeedSource.lines``, runs until the files available now are processed,
records its progress in a checkpoint and leaves its results in an output folder, which it then reads
back. Running a job again on the same checkpoint after more files have landed continues where it
stopped; nothing is lost or counted twice, because each micro-batch's output is replaced, not appended,
when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import feed as ops
from tidewater.operators import ticks
from tidewater.operators.history import value_history
from tidewater.operators.spread import dealt
from tidewater.plans import feed as plans
from tidewater.session import path_exists
from tidewater.sources.landed import landed_lines, landed_rows, number_lines
from tidewater.sources.sinks import read_batches, write_batch
from tidewater.streaming import numbering, state
from tidewater.streaming.table_state import KeyedState, running_peaks
from tidewater.streaming.runner import drain, for_each_batch


@dataclass(frozen=True)
class FeedSource:
    """Where the feed lands and how to cut it into ticks.

    ``landing`` is the folder files land in; file names are reported relative to ``names_from``.
    Files modified before ``start_us`` pre-exist the stream and are skipped. ``files_per_trigger`` bounds
    a micro-batch; ``state_partitions`` sets how many partitions a stateful job keeps its state in (fixed
    by the checkpoint once the job has started; the session's shuffle partitions when not given). Files
    more than ``max_file_age`` older than the newest one seen are skipped, by default none.

    With ``columnar``, the folder holds Parquet files of feed lines (see ``landed_rows``) instead of text files.
    They should land in the order of arrival times; ``names_from`` is not used then.
    """

    landing: str
    names_from: str | None = None
    start_us: int = plans.START_US
    n_ticks: int = plans.FEED_TICKS
    files_per_trigger: int | None = None
    state_partitions: int | None = None
    max_file_age: str = "36500d"
    columnar: bool = False

    def lines(self, spark: SparkSession) -> DataFrame:
        """The stream of new lines, with their tick. Lines of text files are numbered in each micro-batch (see ``_run``)."""
        if self.columnar:
            raw = ops.arrived_since(landed_rows(spark, self.landing, True, self.files_per_trigger, self.max_file_age), self.start_us)
        else:
            raw = landed_lines(spark, self.landing, self.names_from, self.start_us, True, self.files_per_trigger, self.max_file_age)
        return raw.withColumn("tick", ticks.tick_of("modified_at", self.start_us))

    def history(self, spark: SparkSession) -> DataFrame:
        """Lines of the files that were in the folder before the stream's start."""
        raw = landed_rows(spark, self.landing, False) if self.columnar else landed_lines(spark, self.landing, self.names_from, stream=False)
        return raw.where(F.col("modified_at") < F.timestamp_micros(F.lit(self.start_us)))

    @property
    def last_tick(self) -> int:
        return self.n_ticks - 1


def _run(
    spark: SparkSession, stream: DataFrame, handle, checkpoint: str, name: str, recover: bool, output_mode: str = "append", src: FeedSource | None = None, numbered: bool = True
) -> None:
    """Drain ``stream`` into ``handle``. Lines of text files get their ``line_no`` here, unless ``numbered`` is off
    because the job has no use for it."""
    partitions = src.state_partitions if src is not None else None

    def number(batch: DataFrame, batch_id: int) -> None:
        handle(number_lines(batch) if numbered and "block" in batch.columns else batch, batch_id)

    drain(for_each_batch(stream, number, output_mode), checkpoint, name=name, recover=recover, spark=spark, state_partitions=partitions)


# ---------------------------------------------------------------- ingest and quarantine

RECORD_SCHEMA = "file_name string, line_no int, key string, category string, value int, tick int, batch_id long"
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string, tick int, batch_id long"


def ingest(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Parse every new line; valid records go to ``out/records``, a table partitioned by tick, and bad
    lines, with their file, line number, text, reason and tick, to ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = ops.parsed(batch).persist()
        good = p.where(F.col("reason").isNull()).select("tick", "file_name", "line_no", "key", "category", "value")
        bad = p.where(F.col("reason").isNotNull()).select("tick", "file_name", "line_no", "line", "reason")
        write_batch(good, f"{out}/records", batch_id, ["tick"])
        write_batch(bad, f"{out}/quarantine", batch_id)
        p.unpersist()

    _run(spark, src.lines(spark), handle, checkpoint, "feed_ingest", recover, src=src)
    return read_batches(spark, f"{out}/records", RECORD_SCHEMA).select("tick", "file_name", "line_no", "key", "category", "value")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- raw lines and files


def stream_lines(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Every new line as stored, with its tick."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("tick", "file_name", "line_no", "line"), out, batch_id)

    _run(spark, src.lines(spark), handle, checkpoint, "stream_lines", recover, src=src)
    return read_batches(spark, out, "tick int, file_name string, line_no int, line string, batch_id long").drop("batch_id")


def new_files(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """The files the stream picked up: tick and number of lines of each."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_file = batch.groupBy("file_name").agg(F.min("tick").alias("tick"), F.count(F.lit(1)).alias("n_lines"))
        write_batch(per_file, out, batch_id)

    _run(spark, src.lines(spark), handle, checkpoint, "stream_new_files", recover, src=src, numbered=False)
    files = read_batches(spark, out, "file_name string, tick int, n_lines long, batch_id long")
    return files.groupBy("file_name").agg(F.min("tick").alias("tick"), F.sum("n_lines").cast("long").alias("n_lines"))


# ---------------------------------------------------------------- per-tick counts


def tick_partials(
    spark: SparkSession,
    src: FeedSource,
    partial: Callable[[DataFrame], DataFrame],
    schema: str,
    out: str,
    checkpoint: str,
    name: str,
    recover: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Run ``partial`` on every micro-batch and keep its rows; returns all of them. It gets line numbers if ``numbered``.

    ``partial`` turns a batch of lines into per-tick partial aggregates (counts, sums) that the caller
    merges by summing. Nothing is held in state between batches, so a tick whose files arrive in two
    micro-batches, or across a restart, is still counted whole and once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), out, batch_id)

    _run(spark, src.lines(spark), handle, checkpoint, name, recover, src=src, numbered=numbered)
    return read_batches(spark, out, schema + ", batch_id long").drop("batch_id")


def tick_line_counts(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Lines per tick with at least one line, valid or not."""
    parts = tick_partials(spark, src, plans.line_counts, "tick int, n long", out, checkpoint, "tick_line_counts", recover)
    return parts.groupBy("tick").agg(F.sum("n").cast("long").alias("n"))


def category_counts(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Valid records per tick and category, with no carry-over between ticks."""

    def partial(batch: DataFrame) -> DataFrame:
        return ops.valid(batch).groupBy("tick", "category").agg(F.count(F.lit(1)).alias("n"))

    parts = tick_partials(spark, src, partial, "tick int, category string, n long", out, checkpoint, "category_counts", recover)
    return parts.groupBy("tick", "category").agg(F.sum("n").cast("long").alias("n"))


def one_category_counts(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, category: str = "MEDIUM", recover: bool = False) -> DataFrame:
    """Valid records of one category per tick, every tick reported (0 when none)."""

    def partial(batch: DataFrame) -> DataFrame:
        return plans.line_counts(ops.valid(batch).where(F.col("category") == category))

    parts = tick_partials(spark, src, partial, "tick int, n long", out, checkpoint, "one_category_counts", recover)
    return ticks.fill_ticks(spark, parts.groupBy("tick").agg(F.sum("n").alias("n")), src.n_ticks, ["n"])


def line_count(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Lines per tick, every tick of the feed reported (0 when none)."""
    return ticks.fill_ticks(spark, tick_line_counts(spark, src, out, checkpoint, recover), src.n_ticks, ["n"])


def running_total(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Lines per tick and the running total since the feed started."""
    return ticks.running_sum(line_count(spark, src, out, checkpoint, recover), "n", "total")


def tick_category_running(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Running count of valid records per category at the end of every tick."""
    per = category_counts(spark, src, out, checkpoint, recover)
    return plans.tick_category_running(spark, per, src.n_ticks)


def window_counts(
    spark: SparkSession,
    src: FeedSource,
    out: str,
    checkpoint: str,
    recover: bool = False,
    specs: tuple[tuple[int, int], ...] = ((3, 1), (5, 2)),
) -> DataFrame:
    """Sliding line counts kept incrementally in the state store, one column per (length, slide) spec.

    The state is one row per tick, the step that all windows share, so each line is counted once however many windows
    hold it; windows add up their ticks when the result is read. It is kept for the whole feed, so a file counts however
    late it lands. Each micro-batch writes the ticks it changed; the largest count of a tick is its latest. A tick has
    0 where an empty window ends, null where no window of a spec ends.
    """
    per_tick = src.lines(spark).groupBy("tick").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    _run(spark, per_tick, handle, checkpoint, "window_counts", recover, output_mode="update", src=src)
    counts = read_batches(spark, out, "tick int, n long, batch_id long").groupBy("tick").agg(F.max("n").alias("n"))
    return plans.sliding_counts(spark, counts, src.n_ticks, specs)


# ---------------------------------------------------------------- one read, several outputs


def fan_out(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """From one read of each micro-batch, three outputs: line counts per tick (``out/lines``), the values of
    the watched key (``out/watched``) and valid and negative counts per tick (``out/negative``).

    The batch is persisted once and parsed once; each branch is written as its own replay-safe output.
    The result joins the branches by tick, with the batch time of each tick.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = ops.parsed(batch).persist()
        ok = F.col("reason").isNull()
        write_batch(plans.line_counts(p), f"{out}/lines", batch_id)
        watched = p.where(ok & (F.col("key") == ops.WATCHED_KEY)).select("tick", "file_name", "line_no", "value")
        write_batch(watched, f"{out}/watched", batch_id)
        negative = p.where(ok).groupBy("tick").agg(
            F.count(F.lit(1)).alias("n_valid"), F.count_if(F.col("value") < 0).alias("n_negative")
        )
        write_batch(negative, f"{out}/negative", batch_id)
        p.unpersist()

    _run(spark, src.lines(spark), handle, checkpoint, "fan_out", recover, src=src)
    lines = read_batches(spark, f"{out}/lines", "tick int, n long, batch_id long").groupBy("tick").agg(F.sum("n").alias("n_lines"))
    watched = read_batches(spark, f"{out}/watched", "tick int, file_name string, line_no int, value int, batch_id long")
    watched = watched.groupBy("tick").agg(F.count(F.lit(1)).alias("n_watched"))
    negative = read_batches(spark, f"{out}/negative", "tick int, n_valid long, n_negative long, batch_id long")
    negative = negative.groupBy("tick").agg(F.sum("n_valid").alias("n_valid"), F.sum("n_negative").alias("n_negative"))
    per_tick = lines.join(watched, "tick", "full").join(negative, "tick", "full")
    return plans.finish_fan_out(spark, per_tick, src.n_ticks, src.start_us)


def watched_values(spark: SparkSession, out: str) -> DataFrame:
    """The fan-out's branch of watched-key values."""
    return read_batches(spark, f"{out}/watched", "tick int, file_name string, line_no int, value int, batch_id long").drop("batch_id")


# ---------------------------------------------------------------- per-key state


def keyed_peaks(
    spark: SparkSession,
    src: FeedSource,
    group: str,
    out: str,
    checkpoint: str,
    recover: bool = False,
    fold: state.Fold | None = None,
    fn: state.StateFn | None = None,
) -> DataFrame:
    """Per tick and ``group`` with valid records: the state function's report, by default the highest
    value the group has reached so far. The state per group lives in the checkpoint.

    ``fold`` shrinks the rows (tick, group, value) where they are read, by default to the highest value per tick and
    group; only what it returns meets by group and reaches the state function ``fn``."""
    recs = ops.valid(src.lines(spark)).select("tick", group, "value")
    folded = recs.mapInPandas(fold or state.tick_peaks(group), recs.schema)
    schema = f"tick int, {group} string, peak int"
    peaks = state.keyed_state(folded, group, fn or state.running_peak(group), schema, "peak int", ["tick"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    _run(spark, peaks, handle, checkpoint, f"peaks_{group}", recover, src=src)
    # A tick whose files arrive in two micro-batches is reported by both; the later report covers the
    # whole tick, and reports never decrease, so the largest one per (tick, group) is the final one.
    reports = read_batches(spark, out, schema + ", batch_id long")
    return reports.groupBy("tick", group).agg(F.max("peak").alias("peak"))


def record_running_counts(spark: SparkSession, src: FeedSource, group: str, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """For every valid record, how many valid records of its ``group`` (key or category) there are up to it in record
    order, 1 for the first.

    A micro-batch stores its records, and how many of each group it has per slot of arrival time. What the slots before
    add is summed when the result is read, so the stream keeps no state and the numbers are the same in whatever order
    files land.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = ops.valid(batch).select("tick", "file_name", "line_no", group, "modified_at").persist()
        write_batch(records, f"{out}/records", batch_id)
        write_batch(numbering.per_slot(records, group), f"{out}/slots", batch_id)
        records.unpersist()

    _run(spark, src.lines(spark), handle, checkpoint, f"running_counts_{group}", recover, src=src)
    records = read_batches(spark, f"{out}/records", f"tick int, file_name string, line_no int, {group} string, modified_at timestamp, batch_id long")
    counts = read_batches(spark, f"{out}/slots", f"{group} string, slot int, n long, batch_id long")
    return numbering.numbered(records.drop("batch_id"), counts.drop("batch_id"), group)


def key_running_counts(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """For every valid record, how many valid records of its key have arrived so far."""
    return record_running_counts(spark, src, "key", out, checkpoint, recover)


def key_running_peaks(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Per tick and key with valid records: the highest value the key has reached so far.

    The peak per key is kept as a state table in ``checkpoint``, so a restart continues from it.
    """
    store = KeyedState(f"{checkpoint}/key_peaks", "key string, peak int", F.max)
    schema = "tick int, key string, peak int"

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports, peaks = running_peaks(ops.valid(batch), "key", store, batch_id)
        write_batch(reports, out, batch_id)
        store.commit(peaks, batch_id)
        reports.unpersist()

    _run(spark, src.lines(spark), handle, checkpoint, "key_running_peaks", recover, src=src, numbered=False)
    reports = read_batches(spark, out, schema + ", batch_id long")
    return dealt(reports.select("tick", "key", "peak"), reports.count(), "tick", "key").groupBy("tick", "key").agg(F.max("peak").alias("peak"))


def first_seen_keys(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Keys new in each tick and keys seen so far.

    The stream keeps each key's first tick in a built-in stateful aggregation, so keys seen before a
    restart are remembered after it; each micro-batch writes only the keys it updated.
    """
    firsts = ops.valid(src.lines(spark)).groupBy("key").agg(F.min("tick").alias("first_tick"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    _run(spark, firsts, handle, checkpoint, "first_seen_keys", recover, output_mode="update", src=src)
    keys = read_batches(spark, out, "key string, first_tick int, batch_id long")
    return plans.first_seen(keys.groupBy("key").agg(F.min("first_tick").alias("first_tick")), src.n_ticks)


# ---------------------------------------------------------------- key tables


def latest_table(folder: str) -> KeyedState:
    """The table that ``key_latest`` keeps in ``folder``. Structs compare field by field, so the largest one is the
    latest in record order."""
    return KeyedState(folder, "key string, last struct<modified_at:timestamp,file_name:string,line_no:int,tick:int,value:int>", F.max)


def key_latest(spark: SparkSession, src: FeedSource, table: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """A table with the latest valid record of every key, merged in as each micro-batch arrives."""
    store = latest_table(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = F.struct("modified_at", "file_name", "line_no", "tick", "value")
        store.commit(ops.valid(batch).groupBy("key").agg(F.max(last).alias("last")), batch_id)

    _run(spark, src.lines(spark), handle, checkpoint, "key_latest", recover, src=src)
    return store.current(spark).select("key", "last.value", "last.tick", "last.file_name", "last.line_no")


def key_totals_from_history(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Per key: valid records in the files that were there before the start, those that landed since, and the sum of
    all their values.

    The history is summed once, into a folder of its own, and every micro-batch adds its own sums beside it; a restart
    finds the history there and does not add it again.
    """

    def sums(lines: DataFrame) -> DataFrame:
        return ops.valid(lines).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("long")).alias("total"))

    schema = "key string, n long, total long"
    if not path_exists(spark, f"{out}/history/_SUCCESS"):
        sums(src.history(spark)).write.mode("overwrite").parquet(f"{out}/history")
    live = tick_partials(spark, src, sums, schema, f"{out}/live", checkpoint, "key_totals", recover)
    history = spark.read.schema(schema).parquet(f"{out}/history")
    both = history.withColumn("live", F.lit(0)).unionByName(live.withColumn("live", F.lit(1)))
    n = lambda live: F.sum(F.when(F.col("live") == live, F.col("n")).otherwise(0)).cast("long")
    return both.groupBy("key").agg(n(0).alias("n_history"), n(1).alias("n_live"), F.sum("total").cast("long").alias("total"))


def key_category_history(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, recover: bool = False) -> DataFrame:
    """Which category each key had from when until when: key, category, valid_from, valid_to.

    A micro-batch adds what it set each key to, one row per key and arrival time, in a folder of its own that a replay
    replaces. The stretches are joined up when the history is read, so files may land in any order.
    """

    def settings(lines: DataFrame) -> DataFrame:
        return ops.valid(lines).groupBy("key", "modified_at").agg(F.max(F.struct("file_name", "line_no", "category")).alias("last"))

    schema = "key string, modified_at timestamp, last struct<file_name: string, line_no: int, category: string>"
    parts = tick_partials(spark, src, settings, schema, out, checkpoint, "key_category_history", recover, numbered=True)
    n_rows = parts.count()
    latest = dealt(parts, n_rows, "key", "modified_at").groupBy(F.col("key"), F.col("modified_at").alias("valid_from")).agg(F.max("last").alias("last"))
    return value_history(latest.select("key", "valid_from", "last.category"), "category", n_rows=n_rows)


# ---------------------------------------------------------------- user callback

BatchCallback = Callable[[DataFrame, object, int], None]


def batch_callback(spark: SparkSession, src: FeedSource, callback: BatchCallback, checkpoint: str, recover: bool = False) -> None:
    """Hand every micro-batch of valid records, with its batch time and id, to ``callback``.

    The batch time is the end of the latest tick in the batch. A callback that writes should replace its
    output for a batch id it has seen, because a batch can be replayed after a failure.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = ops.valid(batch).select("tick", "file_name", "line_no", "key", "category", "value").persist()
        last = recs.agg(F.max("tick")).first()[0]
        if last is not None:
            end_us = src.start_us + (int(last) + 1) * ticks.MICROS
            callback(recs, datetime.fromtimestamp(end_us / ticks.MICROS, tz=timezone.utc), batch_id)
        recs.unpersist()

    _run(spark, src.lines(spark), handle, checkpoint, "batch_callback", recover, src=src)
