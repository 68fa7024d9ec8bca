"""Stream jobs over a six-tick feed written as real files in a scratch folder.

The lines are made up for the test. Tick 2 has no file on purpose, and a pre-existing file (modified
before the start) must be ignored.
"""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.ticks import MICROS, epoch_micros
from tidewater.streaming import feed_jobs
from tidewater.streaming.feed_jobs import FeedSource
from tidewater.streaming.runner import NoCheckpoint, StreamFailed
from tidewater.streaming.table_state import KeyedState, StateLost

START = epoch_micros("2030-01-01T00:00:00")
FILES = [
    # (name, tick offset in seconds, lines)
    ("old.txt", -50.0, ["Key_9,SMALL,100"]),
    ("f0.txt", 0.2, ["Key_1,SMALL,5", "Key_40,MEDIUM,-3"]),
    ("f1.txt", 1.5, ["Key_2,MEDIUM,0", "bad line"]),
    ("f3a.txt", 3.1, ["Key_40,HUGE,-1", "Key_40,MEDIUM,8"]),
    ("f3b.txt", 3.7, ["Key_3,LARGE,-9", "Key_4,MEDIUM,-2", "Key_5,small,1"]),
    ("f4.txt", 4.0, ["Key_1,SMALL,-4", "", "key_40,SMALL,1,,"]),
    ("f5.txt", 5.9, ["Key_2,LARGE,6", "Key_3,SMALL,7\r"]),
]


def land(root, files):
    folder = os.path.join(root, "landing")
    os.makedirs(folder, exist_ok=True)
    for name, offset, lines in files:
        path = os.path.join(folder, name)
        with open(path, "wb") as fh:
            fh.write("".join(line + "\n" for line in lines).encode())
        ns = (START + int(offset * MICROS)) * 1000
        os.utime(path, ns=(ns, ns))
    return folder


@pytest.fixture()
def feed(tmp_path):
    root = str(tmp_path)
    landing = land(root, FILES)
    return root, FeedSource(landing=landing, names_from=root, start_us=START, n_ticks=6, files_per_trigger=2)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_line_counts_fill_empty_ticks(spark, feed):
    root, src = feed
    got = rows(feed_jobs.line_count(spark, src, f"{root}/out", f"{root}/ck"), "tick", "n")
    assert got == [(0, 2), (1, 2), (2, 0), (3, 5), (4, 3), (5, 2)]


def test_running_total_survives_restart(spark, tmp_path):
    root = str(tmp_path)
    src = FeedSource(landing=land(root, FILES[:3]), names_from=root, start_us=START, n_ticks=6, files_per_trigger=1)
    feed_jobs.tick_line_counts(spark, src, f"{root}/out", f"{root}/ck")
    land(root, FILES[3:])
    got = rows(feed_jobs.running_total(spark, src, f"{root}/out", f"{root}/ck", recover=True), "tick", "n", "total")
    assert got == [(0, 2, 2), (1, 2, 4), (2, 0, 4), (3, 5, 9), (4, 3, 12), (5, 2, 14)]


def test_recovery_mode_needs_a_checkpoint(spark, feed):
    root, src = feed
    with pytest.raises(NoCheckpoint):
        feed_jobs.tick_line_counts(spark, src, f"{root}/out", f"{root}/missing", recover=True)


def test_ingest_quarantines_bad_lines(spark, feed):
    root, src = feed
    recs = feed_jobs.ingest(spark, src, f"{root}/out", f"{root}/ck")
    assert len(recs.collect()) == 10
    bad = rows(feed_jobs.quarantine(spark, f"{root}/out"), "file_name", "line_no", "reason")
    assert bad == [("landing/f1.txt", 2, "arity"), ("landing/f3b.txt", 3, "category"), ("landing/f4.txt", 2, "arity"), ("landing/f5.txt", 2, "value")]


def test_fan_out(spark, feed):
    root, src = feed
    got = {r["tick"]: r for r in feed_jobs.fan_out(spark, src, f"{root}/out", f"{root}/ck").collect()}
    assert [got[t]["n_lines"] for t in range(6)] == [2, 2, 0, 5, 3, 2]
    assert [got[t]["n_watched"] for t in range(6)] == [1, 0, 0, 2, 0, 0]
    assert [got[t]["negative_fraction"] for t in range(6)] == [0.5, 0.0, None, 0.75, 0.5, 0.0]


def test_running_counts_per_key(spark, feed):
    root, src = feed
    keys = {(r["file_name"], r["line_no"]): r["n"] for r in feed_jobs.key_running_counts(spark, src, f"{root}/o2", f"{root}/c2").collect()}
    assert keys[("landing/f0.txt", 2)] == 1 and keys[("landing/f3a.txt", 1)] == 2 and keys[("landing/f3a.txt", 2)] == 3
    assert keys[("landing/f4.txt", 1)] == 2 and keys[("landing/f4.txt", 3)] == 1


def test_running_counts_do_not_depend_on_the_order_of_landing(spark, tmp_path):
    found = []
    for name, order in (("first", FILES), ("last", FILES[::-1])):
        root = str(tmp_path / name)
        src = FeedSource(landing=f"{root}/landing", names_from=root, start_us=START, n_ticks=6)
        for i, file in enumerate(order):
            land(root, [file])
            if i % 3 == 2 or i == len(order) - 1:
                got = feed_jobs.record_running_counts(spark, src, "category", f"{root}/out", f"{root}/ck")
        found.append(rows(got, "file_name", "line_no", "n"))
    assert found[0] == found[1] and len(found[0]) == 10


def test_running_counts_go_on_over_slots_and_keep_one_count_per_key_and_slot(spark, tmp_path):
    root = str(tmp_path)
    files = [(f"f{i}.txt", second, ["k,SMALL,1", "k,HUGE,2"]) for i, second in enumerate([1.0, 2.0, 3.0, 25.0, 70.0])]
    src = FeedSource(landing=land(root, files), names_from=root, start_us=START)
    feed_jobs.key_running_counts(spark, src, f"{root}/out", f"{root}/ck")
    assert rows(spark.read.parquet(f"{root}/out/slots"), "key", "slot", "n") == [("k", 0, 6), ("k", 1, 2), ("k", 3, 2)]
    land(root, [("late.txt", 30.0, ["k,SMALL,3", "other,SMALL,1"])])
    got = feed_jobs.key_running_counts(spark, src, f"{root}/out", f"{root}/ck", recover=True).where("key = 'k'")
    assert rows(got, "n", "tick", "line_no") == [(i + 1, tick, i % 2 + 1) for i, tick in enumerate([1, 1, 2, 2, 3, 3, 25, 25])] + [(9, 30, 1), (10, 70, 1), (11, 70, 2)]


def test_a_file_cut_into_blocks_has_the_lines_of_one_read_whole(spark, tmp_path):
    from tidewater.sources.landed import landed_lines

    texts = {"long.txt": "".join(f"{'x' * (i * 7 % 40)}\r\n" if i % 5 else "\n" for i in range(400)), "cut.txt": "one\n\ntwo", "none.txt": "", "end.txt": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "300b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = landed_lines(spark, str(tmp_path), stream=False)
            want = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)]
            assert rows(lines, "file_name", "line_no", "line") == sorted(want)
        assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_peaks_first_seen_and_latest(spark, feed):
    root, src = feed
    peaks = rows(feed_jobs.keyed_peaks(spark, src, "category", f"{root}/o1", f"{root}/c1"), "tick", "category", "peak")
    assert (3, "MEDIUM", 8) in peaks and (1, "MEDIUM", 0) in peaks and (4, "SMALL", 5) in peaks
    key_peaks = rows(feed_jobs.key_running_peaks(spark, src, f"{root}/o2", f"{root}/c2"), "tick", "key", "peak")
    assert (3, "Key_40", 8) in key_peaks and (4, "Key_1", 5) in key_peaks
    seen = rows(feed_jobs.first_seen_keys(spark, src, f"{root}/o3", f"{root}/c3"), "tick", "n_new", "n_seen")
    assert seen == [(0, 2, 2), (1, 1, 3), (2, 0, 3), (3, 2, 5), (4, 1, 6), (5, 0, 6)]
    latest = {r["key"]: (r["value"], r["tick"]) for r in feed_jobs.key_latest(spark, src, f"{root}/t", f"{root}/c4").collect()}
    assert latest == {"Key_1": (-4, 4), "Key_40": (8, 3), "Key_2": (6, 5), "Key_3": (-9, 3), "Key_4": (-2, 3), "key_40": (1, 4)}


def test_replayed_writes_leave_no_duplicates(spark, tmp_path):
    from tidewater.sources.sinks import read_batches, write_batch

    out = str(tmp_path / "sink")
    df = spark.createDataFrame([(0, "a"), (1, "b")], "tick int, v string")
    write_batch(df, out, 0, ["tick"])
    write_batch(spark.createDataFrame([(1, "c")], "tick int, v string"), out, 1, ["tick"])
    write_batch(df, out, 0, ["tick"])
    got = rows(read_batches(spark, out), "batch_id", "tick", "v")
    assert got == [(0, 0, "a"), (0, 1, "b"), (1, 1, "c")]


def test_key_table_merge_is_idempotent(spark, tmp_path):
    table = feed_jobs.latest_table(str(tmp_path / "latest"))
    last = "named_struct('modified_at', timestamp_micros(tick * 1000000L), 'file_name', 'f', 'line_no', 1, 'tick', tick, 'value', value) AS last"
    changes = lambda *rows: spark.createDataFrame(rows, "key string, value int, tick int").selectExpr("key", last)
    read = lambda: rows(table.current(spark).select("key", "last.value", "last.tick"), "key", "value", "tick")
    first, later = changes(("a", 1, 2), ("b", 2, 2)), changes(("a", 5, 3), ("b", 9, 1))
    table.commit(first, 0)
    table.commit(later, 1)
    assert read() == [("a", 5, 3), ("b", 2, 2)]
    table.commit(later, 1)
    assert read() == [("a", 5, 3), ("b", 2, 2)]


def test_key_table_survives_a_crash_while_it_is_written(spark, tmp_path):
    root = str(tmp_path)
    src = FeedSource(landing=land(root, FILES), names_from=root, start_us=START, n_ticks=6, files_per_trigger=2)
    want = rows(feed_jobs.key_latest(spark, src, f"{root}/whole", f"{root}/ck1"), "key", "value", "tick")
    commit, failures = KeyedState.commit, []

    def failing(self, changes, batch_id):
        if batch_id == 2 and not failures:
            failures.append(batch_id)
            # half a write, made up for the test: rows are there, the mark of success is not
            changes.write.parquet(f"{self.folder}/changes/{batch_id}")
            os.remove(f"{self.folder}/changes/{batch_id}/_SUCCESS")
            raise RuntimeError("lost while writing")
        commit(self, changes, batch_id)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedState, "commit", failing)
        with pytest.raises(StreamFailed):
            feed_jobs.key_latest(spark, src, f"{root}/table", f"{root}/ck2")
        assert failures == [2]
        got = feed_jobs.key_latest(spark, src, f"{root}/table", f"{root}/ck2", recover=True)
    assert rows(got, "key", "value", "tick") == want


def test_state_is_stored_whole_now_and_then(spark, tmp_path):
    store = KeyedState(str(tmp_path / "counts"), "key string, n long", F.sum, whole_every=2)
    for batch in range(5):
        assert rows(store.before(spark, batch), "key", "n") == ([("hot", batch)] if batch else [])
        store.commit(spark.createDataFrame([("hot", 1)], "key string, n long"), batch)
    assert sorted(os.listdir(tmp_path / "counts" / "whole")) == ["2", "4"]
    assert rows(store.current(spark), "key", "n") == [("hot", 5)]


def test_columnar_feed_keeps_record_order(spark, tmp_path):
    """Two files that arrive in the same millisecond, in a different order than their names, over two micro-batches."""
    landing = str(tmp_path / "landing")
    for name, micros in (("z", 10), ("a", 20)):
        lines = spark.createDataFrame([(name, n, "k,SMALL,1") for n in (1, 2)], "file_name string, line_no int, line string")
        at = F.timestamp_micros(F.lit(START + micros)).alias("modified_at")
        lines.select("file_name", at, "line_no", "line").coalesce(1).write.mode("append").parquet(landing)
    src = FeedSource(landing, start_us=START, n_ticks=1, files_per_trigger=1, columnar=True)
    got = rows(feed_jobs.key_running_counts(spark, src, f"{tmp_path}/out", f"{tmp_path}/ck"), "n", "file_name", "line_no")
    assert got == [(1, "z", 1), (2, "z", 2), (3, "a", 1), (4, "a", 2)]


def test_totals_start_from_history_once(spark, tmp_path):
    root = str(tmp_path)
    src = FeedSource(landing=land(root, FILES[:3]), names_from=root, start_us=START, n_ticks=6, files_per_trigger=1)
    feed_jobs.key_totals_from_history(spark, src, f"{root}/out", f"{root}/ck")
    land(root, [("late.txt", 4.5, ["Key_9,HUGE,-30", "Key_1,SMALL,2"])])
    got = feed_jobs.key_totals_from_history(spark, src, f"{root}/out", f"{root}/ck", recover=True)
    assert rows(got, "key", "n_history", "n_live", "total") == [("Key_1", 0, 2, 7), ("Key_2", 0, 1, 0), ("Key_40", 0, 1, -3), ("Key_9", 1, 1, 70)]


def test_incremental_window_counts(spark, feed):
    root, src = feed
    got = rows(feed_jobs.window_counts(spark, src, f"{root}/out", f"{root}/ck"), "tick", "total_3", "total_5")
    # per-tick lines 2, 2, 0, 5, 3, 2
    assert got == [(0, 2, None), (1, 4, 4), (2, 4, None), (3, 7, 9), (4, 8, None), (5, 10, 12)]


def test_table_running_counts_per_category(spark, feed):
    root, src = feed
    cats = rows(feed_jobs.record_running_counts(spark, src, "category", f"{root}/o1", f"{root}/c1"), "category", "n", "file_name", "line_no")
    assert [c[:2] for c in cats] == [("HUGE", 1), ("LARGE", 1), ("LARGE", 2), ("MEDIUM", 1), ("MEDIUM", 2), ("MEDIUM", 3), ("MEDIUM", 4), ("SMALL", 1), ("SMALL", 2), ("SMALL", 3)]
    order = {c[2:]: c[1] for c in cats if c[0] == "MEDIUM"}
    assert order == {("landing/f0.txt", 2): 1, ("landing/f1.txt", 1): 2, ("landing/f3a.txt", 2): 3, ("landing/f3b.txt", 2): 4}


def test_per_batch_category_counts(spark, feed):
    root, src = feed
    got = rows(feed_jobs.category_counts(spark, src, f"{root}/o1", f"{root}/c1"), "tick", "category", "n")
    assert [g for g in got if g[0] == 3] == [(3, "HUGE", 1), (3, "LARGE", 1), (3, "MEDIUM", 2)]
    medium = rows(feed_jobs.one_category_counts(spark, src, f"{root}/o2", f"{root}/c2"), "tick", "n")
    assert medium == [(0, 1), (1, 1), (2, 0), (3, 2), (4, 0), (5, 0)]
    running = rows(feed_jobs.tick_category_running(spark, src, f"{root}/o3", f"{root}/c3"), "tick", "category", "total")
    assert (2, "MEDIUM", 2) in running and (5, "SMALL", 3) in running and (0, "HUGE", 0) in running


def test_continuous_query_drains_then_stops(spark, feed):
    from tidewater.operators.feed import parsed
    from tidewater.sources.landed import number_lines
    from tidewater.sources.sinks import read_batches, write_batch
    from tidewater.streaming.runner import for_each_batch, start

    root, src = feed
    out = f"{root}/out"

    def handle(batch, batch_id):
        write_batch(parsed(number_lines(batch)).select("tick", "file_name", "line_no", "reason"), out, batch_id)

    query = start(for_each_batch(src.lines(spark), handle), f"{root}/ck", interval="200 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert not query.isActive
    assert read_batches(spark, out).count() == 14


def test_results_do_not_depend_on_batching(spark, tmp_path):
    root = str(tmp_path)
    landing = land(root, FILES)
    results = []
    for per_trigger in (1, 3, 100):
        src = FeedSource(landing=landing, names_from=root, start_us=START, n_ticks=6, files_per_trigger=per_trigger)
        run = f"{root}/run{per_trigger}"
        results.append(rows(feed_jobs.running_total(spark, src, f"{run}/out", f"{run}/ck"), "tick", "n", "total"))
    assert results[0] == results[1] == results[2]


def test_failed_batch_is_replayed_without_duplicates(spark, tmp_path):
    from tidewater.plans.feed import line_counts
    from tidewater.sources.sinks import read_batches, write_batch
    from tidewater.streaming.runner import drain, for_each_batch

    root = str(tmp_path)
    src = FeedSource(landing=land(root, FILES), names_from=root, start_us=START, n_ticks=6, files_per_trigger=2)
    out, ck = f"{root}/out", f"{root}/ck"
    failures = []

    def handle(batch, batch_id):
        write_batch(line_counts(batch), out, batch_id)
        if batch_id == 1 and not failures:
            failures.append(batch_id)
            # a failure made up for the test: the sink has written, the batch is not committed
            raise RuntimeError("sink failed after writing")

    with pytest.raises(StreamFailed):
        drain(for_each_batch(src.lines(spark), handle), ck)
    drain(for_each_batch(src.lines(spark), handle), ck)
    got = rows(read_batches(spark, out).groupBy("tick").sum("n"), "tick", "sum(n)")
    assert failures == [1]
    assert got == [(0, 2), (1, 2), (3, 5), (4, 3), (5, 2)]


def test_lost_state_version_is_refused(spark, tmp_path):
    store = KeyedState(str(tmp_path / "state"), "key string, n long", F.sum)
    assert store.before(spark, 0).count() == 0
    store.commit(spark.createDataFrame([("a", 1)], "key string, n long"), 0)
    assert store.before(spark, 1).count() == 1
    with pytest.raises(StateLost):
        store.before(spark, 5)


def test_state_partitions_apply_to_the_stream_only(spark, feed):
    from dataclasses import replace

    root, src = feed
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = rows(feed_jobs.first_seen_keys(spark, replace(src, state_partitions=3), f"{root}/o", f"{root}/ck"), "tick", "n_seen")
    assert got[-1] == (5, 6)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(p for p in os.listdir(f"{root}/ck/state/0") if p.isdigit()) == ["0", "1", "2"]


RESTARTABLE = {
    "key_counts": lambda spark, src, out, ck, rec: feed_jobs.record_running_counts(spark, src, "key", out, ck, rec),
    "key_peaks": lambda spark, src, out, ck, rec: feed_jobs.key_running_peaks(spark, src, out, ck, rec),
    "category_peaks_state_store": lambda spark, src, out, ck, rec: feed_jobs.keyed_peaks(spark, src, "category", out, ck, rec),
    "first_seen": lambda spark, src, out, ck, rec: feed_jobs.first_seen_keys(spark, src, out, ck, rec),
    "latest": lambda spark, src, out, ck, rec: feed_jobs.key_latest(spark, src, f"{out}/table", ck, rec),
    "windows": lambda spark, src, out, ck, rec: feed_jobs.window_counts(spark, src, out, ck, rec),
}


@pytest.mark.parametrize("name", sorted(RESTARTABLE))
def test_restart_equals_uninterrupted_run(spark, tmp_path, name):
    job = RESTARTABLE[name]
    whole_root, split_root = str(tmp_path / "whole"), str(tmp_path / "split")
    whole = FeedSource(landing=land(whole_root, FILES), names_from=whole_root, start_us=START, n_ticks=6, files_per_trigger=2)
    want = sorted(map(tuple, job(spark, whole, f"{whole_root}/out", f"{whole_root}/ck", False).collect()), key=repr)
    split = FeedSource(landing=land(split_root, FILES[:3]), names_from=split_root, start_us=START, n_ticks=6, files_per_trigger=2)
    job(spark, split, f"{split_root}/out", f"{split_root}/ck", False).collect()
    land(split_root, FILES[3:])
    got = sorted(map(tuple, job(spark, split, f"{split_root}/out", f"{split_root}/ck", True).collect()), key=repr)
    assert got == want


def test_files_landing_late_count_everywhere(spark, tmp_path):
    """One file lands after later ones were read, one is over a week older than the newest; its name needs encoding."""
    root = str(tmp_path)
    start = START - 9 * 86_400 * MICROS
    first = [f for f in FILES if f[0] != "f1.txt"]
    src = FeedSource(landing=land(root, first[1:]), names_from=root, start_us=start, n_ticks=9 * 86_400 + 6, files_per_trigger=2)
    jobs = {"lines": feed_jobs.stream_lines, "files": feed_jobs.new_files, "windows": feed_jobs.window_counts}
    run = lambda name, **more: jobs[name](spark, src, f"{root}/{name}/out", f"{root}/{name}/ck", **more)
    for name in jobs:
        run(name)
    land(root, [FILES[2], ("a late+file 100%.txt", -8.5 * 86_400, ["Key_7,SMALL,1"])])
    late_tick = 43_200
    again = {name: run(name, recover=True) for name in jobs}
    late = rows(again["lines"].where("file_name LIKE '%late%'"), "file_name", "line_no", "line", "tick")
    assert late == [("landing/a late+file 100%.txt", 1, "Key_7,SMALL,1", late_tick)]
    assert again["lines"].count() == 15
    assert rows(again["files"].where("file_name LIKE '%f1.txt'"), "file_name", "n_lines") == [("landing/f1.txt", 2)]
    windows = {r["tick"]: r["total_3"] for r in again["windows"].where("total_3 > 0").collect()}
    base = 9 * 86_400
    assert [windows[late_tick + k] for k in range(3)] == [1, 1, 1]
    assert [windows[base + k] for k in range(6)] == [2, 4, 4, 7, 8, 10]


def test_publishing_again_replaces_the_whole_folder(spark, tmp_path):
    from tidewater.plans.feed import publish

    table = lambda rows: spark.createDataFrame(rows, "tick int, key string, category string, value int")
    out = str(tmp_path / "out")
    publish(table([(0, "a", "SMALL", 1), (1, "b", "HUGE", 2)]), out)
    again = publish(table([(1, "with\rreturn", "HUGE", 3)]), out)
    assert rows(again, "tick", "line") == [(1, "with\rreturn,HUGE,3")]


def test_sessions_start_from_history_and_end_when_keys_fall_idle(spark, tmp_path):
    from tidewater.streaming.sessions import OPEN, key_sessions

    root, files = str(tmp_path), [
        ("h0.txt", -5000.0, ["a,SMALL,1"]),
        ("h1.txt", -800.0, ["a,SMALL,2", "b,SMALL,5"]),
        ("h2.txt", -60.0, ["a,HUGE,3"]),
        ("s0.txt", 100.0, ["b,SMALL,7", "a,SMALL,-4", "not a record"]),
        ("s1.txt", 1000.0, ["a,SMALL,10"]),  # exactly the gap
        ("s2.txt", 1900.5, ["a,SMALL,20"]),  # half a second more
        ("s3.txt", 4000.0, ["c,SMALL,1", "c,LARGE,1"]),
        ("s4.txt", 8000.0, ["a,SMALL,30"]),
        ("s5.txt", 8900.0, ["a,SMALL,40", "b,SMALL,1"]),
    ]
    src = lambda: FeedSource(landing=f"{root}/landing", names_from=root, start_us=START, n_ticks=10_000, files_per_trigger=1, state_partitions=2)
    want = [("a", -5000.0, -5000.0, 1, 1), ("a", -800.0, 1000.0, 4, 11), ("a", 1900.5, 1900.5, 1, 20), ("b", -800.0, 100.0, 2, 12), ("c", 4000.0, 4000.0, 2, 2)]
    last = [("a", 8000.0, 8900.0, 2, 70), ("b", 8900.0, 8900.0, 1, 1)]
    seconds = lambda t: round((t.timestamp() * MICROS - START) / MICROS, 3)
    found = lambda df: sorted((r.key, seconds(r.started_at), seconds(r.ended_at), r.n, r.total) for r in df.collect())
    land(root, files[:8])
    assert found(key_sessions(spark, src(), f"{root}/out", f"{root}/ck")) == sorted([*want, ("a", 8000.0, 8000.0, 1, 30)])
    land(root, files[8:])
    assert found(key_sessions(spark, src(), f"{root}/out", f"{root}/ck", recover=True)) == sorted([*want, *last])
    held = spark.read.format("statestore").option("path", f"{root}/ck").option("stateVarName", OPEN).load()
    assert {r.key.key for r in held.collect()} == {"a", "b"}  # c fell idle


def test_a_task_sends_each_session_of_a_key_to_its_state_once():
    import pandas as pd
    from tidewater.streaming.sessions import span_fold

    second = lambda at: pd.DataFrame({"key": ["a", "b"], "started": [at, at], "ended": [at, at], "n": [1, 1], "total": [at, -1]})
    at = [*range(50, 100), *range(50), *range(200, 210)]  # the pause before 200 is over the gap
    want = [("a", 0, 99, 100, sum(range(100))), ("a", 200, 209, 10, sum(range(200, 210))), ("b", 0, 99, 100, -100), ("b", 200, 209, 10, -10)]
    for most_rows in (500_000, 20):
        spans = pd.concat(span_fold(100, most_rows)(second(t) for t in at))
        assert sorted(spans.itertuples(index=False, name=None)) == want


def test_category_history_joins_up_over_slots_batches_and_restarts(spark, tmp_path):
    root = str(tmp_path)
    files = [
        ("a.txt", 1.0, ["k,SMALL,1", "k,LARGE,1", "other,HUGE,1"]),
        ("b.txt", 70.0, ["k,LARGE,2"]),
        ("c.txt", 200.0, ["k,HUGE,3", "k,bad,3"]),
        ("d.txt", 201.0, ["k,HUGE,3"]),
        ("e.txt", 400.0, ["k,SMALL,4"]),
        ("late.txt", 130.0, ["k,SMALL,5"]),
    ]
    src = FeedSource(landing=land(root, files[:3]), names_from=root, start_us=START, files_per_trigger=1)
    feed_jobs.key_category_history(spark, src, f"{root}/out", f"{root}/ck")
    land(root, files[3:])
    history = feed_jobs.key_category_history(spark, src, f"{root}/out", f"{root}/ck", recover=True)
    second = lambda at: ((F.unix_micros(at) - START) / MICROS).cast("int").alias(at)
    got = sorted(tuple(r) for r in history.where("key = 'k'").select(second("valid_from"), second("valid_to"), "category").collect())
    assert got == [(1, 130, "LARGE"), (130, 200, "SMALL"), (200, 400, "HUGE"), (400, None, "SMALL")]
    assert history.where("key = 'other' AND valid_to IS NULL").count() == 1
