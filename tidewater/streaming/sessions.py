"""Sessions of each item key, followed by a stream: stretches of records with no longer pause than a given gap.

The state per key is its open sessions alone. It starts from what the files before the stream left open. A timer ends a
session once the feed is past its end by more than the gap; the session is then reported and its state dropped, so the
state holds keys that are active, not all that ever were. What is open at the end of a run is read from the state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from tidewater.operators import feed as ops
from tidewater.session import path_exists
from tidewater.sources.sinks import read_batches, write_batch
from tidewater.streaming.feed_jobs import FeedSource
from tidewater.streaming.runner import drain, for_each_batch
from tidewater.streaming.state import Fold

cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

# Times are microseconds since 1970.
SPAN = "started long, ended long, n long, total long"
OPEN = "open_sessions"
# About so many rows are merged at once where the feed is read.
FOLD_ROWS = 500_000
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def joined(spans: list[tuple[int, int, int, int]], gap: int) -> list[tuple[int, int, int, int]]:
    """Spans (started, ended, n, total) as sessions: those at most ``gap`` apart become one."""
    out: list[tuple[int, int, int, int]] = []
    for started, ended, n, total in sorted(spans):
        if out and started - out[-1][1] <= gap:
            first, last, m, sum_ = out[-1]
            out[-1] = (first, max(last, ended), m + n, sum_ + total)
        else:
            out.append((started, ended, n, total))
    return out


class Sessions(StatefulProcessor):
    """Joins each key's spans to sessions and reports those that are over."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState(OPEN, SPAN)

    def _wake(self, sessions: list[tuple[int, int, int, int]]) -> None:
        """Set the key's one timer to when its first session is over, in whole milliseconds."""
        self.handle.registerTimer((min(s[1] for s in sessions) + self.gap) // 1000 + 1)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: TimerValues) -> None:
        session = (initialState.started, initialState.ended, initialState.n, initialState.total)
        self.open.put([session])
        self._wake([session])

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        before = [tuple(s) for s in self.open.get()]
        sessions = joined([*before, *((r.started, r.ended, r.n, r.total) for r in rows)], self.gap)
        self.open.put(sessions)
        if not before:  # else its timer is set; where that is now too early, it sets the next
            self._wake(sessions)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        sessions = [tuple(s) for s in self.open.get()]
        left = [s for s in sessions if s[1] + self.gap >= now]
        if left:
            self.open.put(left)
            self._wake(left)
        else:
            self.open.clear()
        for started, ended, n, total in sessions:
            if ended + self.gap < now:
                yield Row(key=key[0], started=started, ended=ended, n=n, total=total)


def merged_spans(spans: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Rows of key, started, ended, n and total with those of a key that are at most ``gap`` apart made one."""
    codes, keys = pd.factorize(spans["key"])
    order = np.lexsort((spans["started"], codes))
    codes, started, ended = codes[order], spans["started"].values[order], spans["ended"].values[order]
    reached = pd.Series(ended).groupby(codes).cummax().values
    first = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (started[1:] - reached[:-1] > gap)])
    sums = {c: np.add.reduceat(spans[c].values[order], first) for c in ("n", "total")}
    return pd.DataFrame({"key": keys[codes[first]], "started": started[first], "ended": np.maximum.reduceat(ended, first), **sums})


def span_fold(gap: int, most_rows: int = FOLD_ROWS) -> Fold:
    """Fold: the spans of all rows a task reads, so that each key sends few rows to its state, however many it has.

    A task holds about ``most_rows`` rows; where even merged spans are that many, it passes them on and starts anew."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_rows = [], 0
        for rows in batches:
            if rows.empty:
                continue
            held.append(rows)
            n_rows += len(rows)
            if n_rows >= most_rows:
                spans = merged_spans(pd.concat(held, ignore_index=True), gap)
                held, n_rows = [spans], len(spans)
                if 2 * n_rows > most_rows:
                    yield spans
                    held, n_rows = [], 0
        if held:
            yield merged_spans(pd.concat(held, ignore_index=True), gap)

    return fold


def past_sessions(lines: DataFrame, gap_s: int) -> DataFrame:
    """key, started, ended, n, total: the sessions of a table's valid lines."""
    window = F.session_window("modified_at", f"{gap_s} seconds 1 microsecond")  # a pause of the whole gap still joins
    at = F.unix_micros("modified_at")
    sums = [F.min(at).alias("started"), F.max(at).alias("ended"), F.count("*").alias("n"), F.sum(F.col("value").cast("long")).alias("total")]
    return ops.valid(lines).groupBy("key", window).agg(*sums).drop("session_window")


def key_sessions(spark: SparkSession, src: FeedSource, out: str, checkpoint: str, gap_s: int = 900, delay_s: int = 600, recover: bool = False) -> DataFrame:
    """Every session of every key: started_at, ended_at, its records n and the sum of their values, open ones included.

    A record at most ``gap_s`` seconds after the one before joins its session. Files may land up to ``delay_s`` seconds out
    of the order of their times. Closed sessions are kept in ``out``; a later run on the same ``checkpoint`` goes on with
    the open ones.
    """
    gap = gap_s * 1_000_000
    schema = f"key string, {SPAN}"
    past = f"{out}/history"
    if not path_exists(spark, f"{past}/_SUCCESS"):
        past_sessions(src.history(spark), gap_s).write.mode("overwrite").parquet(past)
    history = spark.read.schema(schema).parquet(past)
    still_open = F.col("ended") >= src.start_us - gap
    at = F.unix_micros("modified_at")
    records = ops.valid(src.lines(spark)).select("key", at.alias("started"), at.alias("ended"), F.lit(1).cast("long").alias("n"), F.col("value").cast("long").alias("total"))
    spans = records.mapInPandas(span_fold(gap), schema).withColumn("ended_at", F.timestamp_micros("ended")).withWatermark("ended_at", f"{delay_s} seconds")
    closed = spans.groupBy("key").transformWithState(Sessions(gap), schema, "Append", "EventTime", history.where(still_open).groupBy("key"))
    writer = for_each_batch(closed, lambda batch, batch_id: write_batch(batch, f"{out}/closed", batch_id))
    drain(writer, checkpoint, name="key_sessions", recover=recover, spark=spark, state_partitions=src.state_partitions, settings=STATE_STORE)
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", OPEN).load()
    open_ = state.select("key.key", "list_element.*")
    over = read_batches(spark, f"{out}/closed", f"{schema}, batch_id long").drop("batch_id")
    sessions = history.where(~still_open).unionByName(over).unionByName(open_)
    return sessions.select("key", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "n", "total")


KEY_SESSIONS_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line, modified_at FROM feed_lines),
fields AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lines),
valid AS (
  SELECT f[1] AS key, modified_at, TRY_CAST(f[3] AS INTEGER) AS value FROM fields
  WHERE len(f) = 3 AND f[2] IN ('SMALL', 'MEDIUM', 'LARGE', 'HUGE') AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
marked AS (
  SELECT *, coalesce(modified_at - lag(modified_at) OVER w > INTERVAL 900 SECOND, TRUE) AS first
  FROM valid WINDOW w AS (PARTITION BY key ORDER BY modified_at)),
numbered AS (SELECT *, sum(first::INT) OVER (PARTITION BY key ORDER BY modified_at) AS session FROM marked)
SELECT key, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS n, sum(value)::BIGINT AS total
FROM numbered GROUP BY key, session
"""
