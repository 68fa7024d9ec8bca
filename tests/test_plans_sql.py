"""Every batch job against its expected-result SQL in DuckDB, on the sf0.01 tables and on the odd-rows tables."""

import os

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import accounts, feed, geometry, glossary, pairs, statement

CASES = [
    (pairs.sequence_slices, pairs.SEQUENCE_SLICES_SQL),
    (pairs.sequence_report, pairs.SEQUENCE_REPORT_SQL),
    (pairs.leading_rows, pairs.LEADING_ROWS_SQL),
    (pairs.row_count, pairs.ROW_COUNT_SQL),
    (pairs.pair_key_summary, pairs.PAIR_KEY_SUMMARY_SQL),
    (pairs.key_maps, pairs.KEY_MAPS_SQL),
    (pairs.pair_key_average_pairs, pairs.PAIR_KEY_AVERAGE_PAIRS_SQL),
    (pairs.custom_map, pairs.CUSTOM_MAP_SQL),
    (pairs.custom_key_reduce, pairs.CUSTOM_KEY_REDUCE_SQL),
    (pairs.custom_key_combine, pairs.CUSTOM_KEY_COMBINE_SQL),
    (glossary.glossary_value_filter, glossary.GLOSSARY_VALUE_FILTER_SQL),
    (glossary.glossary_tuple_filter, glossary.GLOSSARY_TUPLE_FILTER_SQL),
    (glossary.glossary_record_filter, glossary.GLOSSARY_RECORD_FILTER_SQL),
    (glossary.custom_filter, glossary.CUSTOM_FILTER_SQL),
    (accounts.account_state_filter, accounts.ACCOUNT_STATE_FILTER_SQL),
    (accounts.account_state_sales, accounts.ACCOUNT_STATE_SALES_SQL),
    (accounts.account_state_totals, accounts.ACCOUNT_STATE_TOTALS_SQL),
    (geometry.segment_far_ends, geometry.SEGMENT_FAR_ENDS_SQL),
    (geometry.route_third_point_filter, geometry.ROUTE_THIRD_POINT_FILTER_SQL),
    (geometry.route_points_flat, geometry.ROUTE_POINTS_FLAT_SQL),
    (geometry.point_set_size_filter, geometry.POINT_SET_SIZE_FILTER_SQL),
    (geometry.point_set_lookup, geometry.POINT_SET_LOOKUP_SQL),
    (geometry.point_set_entries_flat, geometry.POINT_SET_ENTRIES_FLAT_SQL),
    (feed.parse_lines, feed.PARSE_LINES_SQL),
    (feed.rejected_lines, feed.REJECTED_LINES_SQL),
    (feed.feed_file_summary, feed.FEED_FILE_SUMMARY_SQL),
    (feed.feed_line_count, feed.FEED_LINE_COUNT_SQL),
    (feed.feed_medium_count, feed.FEED_MEDIUM_COUNT_SQL),
    (feed.feed_fan_out_table, feed.FEED_FAN_OUT_SQL),
    (feed.feed_category_count, feed.FEED_CATEGORY_COUNT_SQL),
    (feed.feed_window_counts, feed.FEED_WINDOW_COUNTS_SQL),
    (feed.feed_running_total_table, feed.FEED_RUNNING_TOTAL_SQL),
    (feed.feed_tick_value_stats, feed.FEED_TICK_VALUE_STATS_SQL),
    (feed.feed_category_stats, feed.FEED_CATEGORY_STATS_SQL),
    (feed.feed_key_stats, feed.FEED_KEY_STATS_SQL),
    (feed.feed_key_count_per_tick, feed.FEED_KEY_COUNT_PER_TICK_SQL),
    (feed.feed_distinct_keys_per_tick, feed.FEED_DISTINCT_KEYS_PER_TICK_SQL),
    (feed.feed_reject_counts, feed.FEED_REJECT_COUNTS_SQL),
    (feed.feed_category_window_counts, feed.FEED_CATEGORY_WINDOW_COUNTS_SQL),
    (feed.feed_negative_share_window, feed.FEED_NEGATIVE_SHARE_WINDOW_SQL),
    (feed.feed_key_window_counts, feed.FEED_KEY_WINDOW_COUNTS_SQL),
    (feed.feed_watch_key_windows, feed.FEED_WATCH_KEY_WINDOWS_SQL),
    (feed.stream_window_rows_table, feed.STREAM_WINDOW_ROWS_SQL),
    (feed.feed_key_running_peak_table, feed.FEED_KEY_RUNNING_PEAK_SQL),
    (feed.stream_custom_state_table, feed.STREAM_CUSTOM_STATE_SQL),
    (feed.feed_tick_category_running_table, feed.FEED_TICK_CATEGORY_RUNNING_SQL),
    (feed.feed_first_seen_keys_table, feed.FEED_FIRST_SEEN_KEYS_SQL),
    (feed.feed_key_latest_table, feed.FEED_KEY_LATEST_SQL),
    (feed.stream_watch_key_table, feed.STREAM_WATCH_KEY_SQL),
    (feed.stream_new_files_table, feed.STREAM_NEW_FILES_SQL),
    (feed.category_keyed_records, feed.CATEGORY_KEYED_RECORDS_SQL),
    (feed.feed_relanded_files, feed.FEED_RELANDED_FILES_SQL),
    (statement.feed_statement, statement.FEED_STATEMENT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


def test_scale_values_in_order(spark, tables):
    folder, con = tables
    assert_same(pairs.scale_values(spark, folder), con, pairs.SCALE_VALUES_SQL, ordered=True)


def test_row_sink_round_trip_and_rerun(spark, tables, tmp_path):
    folder, con = tables
    out = str(tmp_path / "sink")
    assert_same(pairs.row_sink(spark, folder, out), con, pairs.ROW_SINK_SQL)
    assert_same(pairs.row_sink(spark, folder, out), con, pairs.ROW_SINK_SQL)


def test_row_callback(spark, tables, tmp_path):
    folder, con = tables
    assert_same(pairs.row_callback(spark, folder, out=str(tmp_path / "printed")), con, pairs.ROW_CALLBACK_SQL)


def test_publish_feed(spark, tables, tmp_path):
    folder, con = tables
    out = str(tmp_path / "published")
    assert_same(feed.publish_feed(spark, folder, out), con, feed.PUBLISH_FEED_SQL)


def test_file_contents_differ_by_any_line(spark):
    files = {"a": "uvwxyz", "b": "uvwxyz", "c": "uvwxyZ", "d": "uvwxy", "e": "vuwxyz"}
    rows = [(name, i, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    found = {r.file_name: r for r in feed.file_contents(spark.createDataFrame(rows, "file_name string, modified_at int, line_no int, line string"), 2).collect()}
    assert found["a"].content == found["b"].content and len({r.content for r in found.values()}) == 4
    assert {name: (r.modified_at, r.n_lines) for name, r in found.items()} == {name: (0, len(lines)) for name, lines in files.items()}
