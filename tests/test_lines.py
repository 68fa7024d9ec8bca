"""The strict line parser and formatter on hand-written lines (all made up for the test)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.lines import CATEGORIES, format_line, with_parsed

CASES = [
    ("k,SMALL,1", ("k", "SMALL", 1), None),
    ("k,HUGE,-2147483648", ("k", "HUGE", -2147483648), None),
    ("k,LARGE,+7", ("k", "LARGE", 7), None),
    ("k,SMALL,1,,", ("k", "SMALL", 1), None),
    (",MEDIUM,3", ("", "MEDIUM", 3), None),
    ("k,SMALL,", None, "arity"),
    ("k,SMALL,1,x", None, "arity"),
    ("", None, "arity"),
    ('"a,b",SMALL,1', None, "arity"),
    ("k,small,1", None, "category"),
    ("k,,1", None, "category"),
    ("k,SMALL, 1", None, "value"),
    ("k,SMALL,1.0", None, "value"),
    ("k,SMALL,2147483648", None, "value"),
    ("k,SMALL,1\r", None, "value"),
    ("k,SMALL,1,,\r", None, "arity"),
    ("k,SMALL,١٢", None, "value"),
    ("鍵_1,SMALL,5", ("鍵_1", "SMALL", 5), None),
]


def test_parser_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(CASES)], "i int, line string")
    rows = {r["i"]: r for r in with_parsed(df).collect()}
    for i, (line, record, reason) in enumerate(CASES):
        got = rows[i]
        assert got["reason"] == reason, line
        if record:
            assert (got["key"], got["category"], got["value"]) == record, line


records = st.tuples(
    st.text(alphabet=st.characters(blacklist_characters=",\n", blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(CATEGORIES),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(records, min_size=1, max_size=30))
def test_format_then_parse_is_lossless(spark, rows):
    df = spark.createDataFrame(rows, "key string, category string, value int")
    lines = df.select(F.col("key").alias("k0"), F.col("category").alias("c0"), F.col("value").alias("v0"), format_line("key", "category", "value").alias("line"))
    back = with_parsed(lines).collect()
    for r in back:
        assert r["reason"] is None
        assert (r["key"], r["category"], r["value"]) == (r["k0"], r["c0"], r["v0"])


def test_format_refuses_unwritable_records(spark):
    import pytest

    df = spark.createDataFrame([("a,b", "SMALL", 1)], "key string, category string, value int")
    with pytest.raises(Exception):
        df.select(format_line("key", "category", "value")).collect()
