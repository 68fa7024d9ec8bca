"""Sorted runs of keys, front-coded for exchange and merged by loser trees.

A key is eight 16-bit symbols. A run stores, for each key, how many leading symbols it shares with the one
before, and the rest. The merge uses the same numbers: every key carries the length of its known common prefix
with the last winner and its first symbol after that. Two keys are usually ordered by these alone; symbols
within a known prefix are never compared again, and the merge reports the prefix shared by neighbours.

A merge is cut into many narrow key ranges, each with its own loser tree; the trees advance together, one
numpy operation for all of them.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 8
_DONE = (SYMBOLS + 1) << 16  # sorts after every key


def symbols(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """[n, 8] symbols of keys given as two unsigned 64-bit halves."""
    return np.stack([high, low], 1).astype(">u8").view(">u2").astype(np.uint16)


def halves(keys: np.ndarray) -> np.ndarray:
    """[n, 2] unsigned 64-bit halves of keys given as symbols."""
    return np.ascontiguousarray(keys.astype(">u2")).view(">u8").astype(np.uint64)


def shared_prefix(keys: np.ndarray) -> np.ndarray:
    """How many leading symbols each key of a sorted run shares with the one before (0 for the first)."""
    out = np.zeros(len(keys), np.uint8)
    if len(keys) > 1:
        differ = keys[1:] != keys[:-1]
        out[1:] = np.where(differ.any(1), differ.argmax(1), SYMBOLS)
    return out


def front_code(keys: np.ndarray) -> tuple[bytes, bytes]:
    """(shared prefix lengths, remaining symbols) of a sorted run."""
    shared = shared_prefix(keys)
    return shared.tobytes(), keys[np.arange(SYMBOLS) >= shared[:, None]].tobytes()


def front_decode(shared: bytes, rest: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(keys, shared prefix lengths) of a front-coded run."""
    lengths = np.frombuffer(shared, np.uint8)
    own = np.arange(SYMBOLS) >= lengths[:, None]
    keys = np.zeros(own.shape, np.uint16)
    keys[own] = np.frombuffer(rest, np.uint16)
    # A shared symbol is that of the last key before which stores one in this place.
    source = np.maximum.accumulate(np.where(own, np.arange(len(own))[:, None], 0), 0)
    return np.take_along_axis(keys, source, 0), lengths


def _duel(keys, code_a, at_a, code_b, at_b):
    """Whether a comes before b, and the loser's code relative to the winner."""
    first = code_a <= code_b
    loser = np.where(first, code_b, code_a)
    tie = np.flatnonzero((code_a == code_b) & (code_a < _DONE))
    place = SYMBOLS + 1 - (code_a[tie] >> 16)  # the first symbol not known to be equal
    while len(tie):
        equal = place >= SYMBOLS
        loser[tie[equal]] = 0
        tie, place = tie[~equal], place[~equal]
        a, b = keys[at_a[tie], place].astype(np.int32), keys[at_b[tie], place].astype(np.int32)
        settled = a != b
        won = tie[settled]
        first[won] = a[settled] < b[settled]
        loser[won] = ((SYMBOLS - place[settled]) << 16) | np.maximum(a, b)[settled]
        tie, place = tie[~settled], place[~settled] + 1
    return first, loser


def merge(runs: list[tuple[np.ndarray, np.ndarray]], per_lane: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Merge decoded runs: the order of their keys (positions in the concatenation), and for each the number
    of leading symbols it shares with the one before."""
    n = sum(len(k) for k, _ in runs)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # One more key, for pointers past the end.
    keys = np.concatenate([k for k, _ in runs] + [np.zeros((1, SYMBOLS), np.uint16)])
    shared = np.concatenate([s for _, s in runs] + [np.zeros(1, np.uint8)])
    leaves = 1 << max(1, (len(runs) - 1).bit_length())
    lanes = max(1, n // max(per_lane, 4 * leaves))
    # Ranges of equal width between the smallest and the largest first half.
    top = halves(keys[:n, : SYMBOLS // 2])[:, 0]
    low, high = top.min(), top.max()
    width = (high - low) // np.uint64(lanes) + np.uint64(1)
    lane_of = ((top - low) // width).astype(np.int64)
    offsets = np.cumsum([0] + [len(k) for k, _ in runs])
    at, end = np.zeros((lanes, leaves), np.int64), np.zeros((lanes, leaves), np.int64)
    for r, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        edges = a + np.searchsorted(lane_of[a:b], np.arange(lanes + 1))
        at[:, r], end[:, r] = edges[:-1], edges[1:]

    code = np.where(at < end, (SYMBOLS << 16) | keys[at, 0].astype(np.int32), _DONE).astype(np.int32)
    run = np.broadcast_to(np.arange(leaves), (lanes, leaves))
    lost_run, lost_code = np.zeros((lanes, leaves), np.int64), np.full((lanes, leaves), _DONE, np.int32)
    rows = np.arange(lanes)
    while run.shape[1] > 1:
        half = run.shape[1] // 2
        a, b = run[:, ::2], run[:, 1::2]
        pointer = lambda r: at[rows[:, None], r].ravel()
        first, loser = _duel(keys, code[:, ::2].ravel(), pointer(a), code[:, 1::2].ravel(), pointer(b))
        first = first.reshape(a.shape)
        lost_run[:, half : 2 * half], lost_code[:, half : 2 * half] = np.where(first, b, a), loser.reshape(a.shape)
        run, code = np.where(first, a, b), np.where(first, code[:, ::2], code[:, 1::2])
    run, code = run[:, 0], code[:, 0]

    out, prefixes, places = [], [], []
    lane = rows
    while True:
        live = code < _DONE
        n_live = int(live.sum())
        if not n_live:
            break
        if n_live < 0.7 * len(live):  # finished trees drop out
            at, end, lost_run, lost_code, run, code, lane = (x[live] for x in (at, end, lost_run, lost_code, run, code, lane))
            rows, live = np.arange(n_live), np.ones(n_live, bool)
        pointer = at[rows, run]
        out.append(pointer[live])
        prefixes.append(SYMBOLS - (code[live] >> 16))
        places.append(lane[live])
        pointer = pointer + live
        at[rows, run] = pointer
        prefix = shared[pointer].astype(np.int64)
        code = np.where(pointer < end[rows, run], ((SYMBOLS - prefix) << 16) | keys[pointer, np.minimum(prefix, SYMBOLS - 1)], _DONE).astype(np.int32)
        node = (leaves + run) >> 1
        while node[0]:  # all leaves are equally deep
            other, other_code = lost_run[rows, node], lost_code[rows, node]
            first, loser = _duel(keys, code, at[rows, run], other_code, at[rows, other])
            lost_run[rows, node], lost_code[rows, node] = np.where(first, other, run), loser
            run, code = np.where(first, run, other), np.where(first, code, other_code)
            node = node >> 1
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(out)[order], np.concatenate(prefixes)[order].astype(np.int64)
