"""Hand every row of a DataFrame to a user's function, and keep what it writes exactly once.

The rows are written with a Spark data source whose tasks call the function. What a task's rows write goes to a file of
that attempt alone; only the files of attempts that Spark accepts are moved into the output when the job commits. A task
that runs twice, after a failure or speculatively, so leaves its rows once.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidewater.sources import snapshots

cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

RowCallback = Callable[[Row, Callable[[str], None]], None]
ATTEMPTS = "_attempts"  # readers pass over names that begin with an underscore
TEXTS_HELD = 10_000


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it. Hadoop writes local folders as file:/folder."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    """The file that holds what an attempt's rows wrote; None if they wrote nothing."""

    name: str | None


class CallbackWriter(DataSourceWriter):
    def __init__(self, schema: StructType, key: str, callback: RowCallback, out: str):
        self.schema = pa.schema([(key, to_arrow_type(schema[key].dataType)), ("printed", pa.string())])
        self.key, self.callback, self.out = key, callback, out

    def write(self, iterator: Iterator[Row]) -> Written:
        files, out = _files(self.out)
        files.create_dir(f"{out}/{ATTEMPTS}")
        name, target = f"part-{uuid.uuid4().hex}.parquet", None
        keys: list = []
        texts: list[str] = []

        def flush() -> None:
            nonlocal target
            if texts:
                target = target or pq.ParquetWriter(f"{out}/{ATTEMPTS}/{name}", self.schema, filesystem=files)
                target.write_table(pa.table([pa.array(keys, self.schema.types[0]), pa.array(texts, pa.string())], schema=self.schema))
                keys.clear()
                texts.clear()

        try:
            for row in iterator:
                self.callback(row, texts.append)
                keys.extend([row[self.key]] * (len(texts) - len(keys)))
                if len(texts) >= TEXTS_HELD:
                    flush()
            flush()
        finally:
            if target is not None:
                target.close()
        return Written(name if target is not None else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, out = _files(self.out)
        files.create_dir(out)
        for message in messages:
            if message is not None and message.name:
                files.move(f"{out}/{ATTEMPTS}/{message.name}", f"{out}/{message.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Attempts' files stay where no reader looks."""


def call_for_each(rows: DataFrame, callback: RowCallback, key: str, folder: str) -> DataFrame:
    """Call ``callback(row, write)`` once for every row, in parallel and in no particular order, and return what it wrote:
    one row of ``key`` and ``printed`` for each text given to ``write``.

    The result is published in ``folder`` (see ``snapshots``): running again replaces it, and a callback that keeps
    failing fails the run and leaves the result of the run before.
    """
    spark = rows.sparkSession

    class Callbacks(DataSource):
        @classmethod
        def name(cls) -> str:
            return "row_callback"

        def writer(self, schema: StructType, overwrite: bool) -> CallbackWriter:
            return CallbackWriter(schema, key, callback, self.options["path"])

    spark.dataSource.register(Callbacks)
    schema = StructType([rows.schema[key]]).add("printed", "string")
    out = snapshots.publish(spark, folder, lambda path: rows.write.format("row_callback").mode("append").save(path))
    return spark.read.schema(schema).parquet(out)
