"""Front coding and loser-tree merging of sorted runs against a plain sort."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import runs


def sorted_run(rng, n, spread):
    high = rng.integers(0, spread, n, dtype=np.uint64) * np.uint64(2**64 // spread)
    low = rng.integers(0, 3, n, dtype=np.uint64)
    pairs = sorted(set(zip(high.tolist(), low.tolist())))
    return runs.symbols(np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs], np.uint64))


def test_front_coding_round_trip():
    keys = sorted_run(np.random.default_rng(1), 500, 200)
    decoded, shared = runs.front_decode(*runs.front_code(keys))
    assert (decoded == keys).all() and (shared == runs.shared_prefix(keys)).all()
    assert len(runs.front_code(keys)[1]) < keys.nbytes
    assert len(runs.front_decode(b"", b"")[0]) == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=9), st.integers(2, 5000), st.integers(1, 64), st.integers(0, 10**6))
def test_merge_equals_sort(sizes, spread, per_lane, seed):
    rng = np.random.default_rng(seed)
    parts = [sorted_run(rng, n, spread) for n in sizes]
    order, shared = runs.merge([(k, runs.shared_prefix(k)) for k in parts], per_lane)
    keys = np.concatenate(parts)
    assert sorted(order.tolist()) == list(range(len(keys)))
    merged = keys[order]
    assert merged.tolist() == sorted(keys.tolist())
    # A range's first key is reported as sharing nothing.
    want = runs.shared_prefix(merged)
    assert ((shared == want) | (shared == 0)).all()
    starts = np.flatnonzero((shared == 0) & (want > 0))
    assert all((merged[i, :4] != merged[i - 1, :4]).any() for i in starts)


def test_merge_of_nothing():
    assert len(runs.merge([(np.zeros((0, 8), np.uint16), np.zeros(0, np.uint8))])[0]) == 0
