"""Per-key state for streams, kept in the checkpoint's state store.

``keyed_state`` runs a user function once per key and micro-batch with that key's rows of the batch in
record order and the state the key left behind. The state is a small tuple per key (a count, a peak), so
the store grows with the number of keys, not with the rows. A key's rows of one micro-batch are handled
by one task; a micro-batch is bounded by the files-per-trigger setting, so even a key that carries a
third of the feed hands each task a bounded slice of it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.feed import RECORD_ORDER

cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

StateFn = Callable[[object, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]
Fold = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def keyed_state(stream: DataFrame, key: str, fn: StateFn, output_schema: str, state_schema: str, order: list[str] | None = None) -> DataFrame:
    """Apply ``fn(key_value, rows_in_order, previous_state_or_None) -> (output_rows, new_state)``.

    Rows reach ``fn`` sorted by ``order`` (record order by default), since Spark delivers a group's rows
    in no particular order.
    """
    order = order or RECORD_ORDER

    def step(key_value: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        if rows.empty:
            return
        if len(rows) > 1:
            rows = rows.sort_values(order, kind="mergesort", ignore_index=True)
        before = state.get if state.exists else None
        out, after = fn(key_value[0], rows, before)
        state.update(after)
        yield out

    return stream.groupBy(key).applyInPandasWithState(step, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def tick_peaks(group: str) -> Fold:
    """Fold: the highest value per tick and group of each batch of rows."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.groupby(["tick", group], as_index=False, sort=False)["value"].max()

    return fold


def running_peak(group: str) -> StateFn:
    """State function: per tick of the batch, the highest value of the group so far."""

    def fn(key_value, rows: pd.DataFrame, before: tuple | None):
        ticks_ = rows["tick"].values
        values = rows["value"].values
        if len(rows) == 1:
            peak = int(values[0]) if before is None else max(int(values[0]), int(before[0]))
            return pd.DataFrame({"tick": ticks_, group: [key_value], "peak": np.array([peak], dtype=np.int32)}), (peak,)
        per_tick = rows.groupby("tick", sort=True)["value"].max()
        peaks = per_tick.cummax().values
        if before is not None:
            peaks = np.maximum(peaks, int(before[0]))
        out = pd.DataFrame({"tick": per_tick.index.values.astype("int32"), group: key_value, "peak": peaks.astype("int32")})
        return out, (int(peaks[-1]),)

    return fn
