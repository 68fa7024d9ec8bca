"""Jobs over the glossary: numbered English and French word pairs, read as one-column tables,
positional tuples and typed word records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import user
from tidewater.operators import records
from tidewater.sources.tables import read_table

GLOSSARY = "glossary"


@dataclass
class Word:
    """A glossary entry as a typed record."""

    english: str
    french: str
    i: int


def glossary_value_filter(spark: SparkSession, root: str, above: int = 12) -> DataFrame:
    """The glossary numbers as a one-column table, keeping values above ``above`` (12 by default)."""
    values = records.value_view(read_table(spark, root, GLOSSARY, ["i"]), "i")
    return values.where(F.col("value") > above)


GLOSSARY_VALUE_FILTER_SQL = "SELECT i AS value FROM glossary WHERE i > 12"


def glossary_tuple_filter(spark: SparkSession, root: str, above: int = 2) -> DataFrame:
    """Rows as (_1 = i, _2 = english, _3 = french) tuples; the words of numbers above ``above`` (2 by default)."""
    tuples = records.tuple_view(read_table(spark, root, GLOSSARY, ["i", "english", "french"]), ["i", "english", "french"])
    return tuples.where(F.col("_1") > above).select("_2", "_3")


GLOSSARY_TUPLE_FILTER_SQL = "SELECT english AS _2, french AS _3 FROM glossary WHERE i > 2"


def glossary_record_filter(spark: SparkSession, root: str, above: int = 2) -> DataFrame:
    """Rows read as ``Word`` records; english and french of numbers above ``above`` (2 by default)."""
    words = records.conform(read_table(spark, root, GLOSSARY), records.record_schema(Word))
    return words.where(F.col("i") > above).select("english", "french")


GLOSSARY_RECORD_FILTER_SQL = "SELECT english, french FROM glossary WHERE i > 2"


def above_twelve(v) -> bool:
    """Example user predicate."""
    return v > 12


def custom_filter(spark: SparkSession, root: str, predicate=above_twelve) -> DataFrame:
    """Glossary numbers kept by a user predicate (null never passes); the default keeps values above 12."""
    values = records.value_view(read_table(spark, root, GLOSSARY, ["i"]), "i")
    return user.filter_values(values, "value", predicate)


CUSTOM_FILTER_SQL = GLOSSARY_VALUE_FILTER_SQL
