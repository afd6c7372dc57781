"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 finalizer.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers in which every input bit affects every output bit."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(_LAST_SHIFT))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value among the sorted ``known`` ones, or the place after the last if it is not there."""
    # Searching in ascending order stays within the processor's cache.
    places = np.empty(len(values), np.intp)
    order = np.argsort(values)
    places[order] = np.searchsorted(known, values[order])
    inside = np.flatnonzero(places < len(known))
    places[inside[known[places[inside]] != values[inside]]] = len(known)
    return places


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """An Arrow array whose lists are consecutive runs of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The rows of each key in turn, from a partition that is sorted by these integer columns."""

    def pieces() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in key])
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *changes.tolist(), len(batch)]):
                yield keys[start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(pieces(), itemgetter(0)):
        first, *more = map(itemgetter(1), group)
        yield pa.concat_batches([first, *more]) if more else first
