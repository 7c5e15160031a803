"""Weighted acyclic automata that count word sequences.

Every path from the root spells a sequence of ``DEPTH`` symbols; equal beginnings
share their arcs. The weight of an arc is the total of all paths through it, so
it counts the sequence that leads there.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Symbols of a path: a language and up to four words.
DEPTH = 5


def sum_equal(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``paths`` (a column per symbol) in order, and their total weights."""
    pairs = [paths[:, k].astype(np.int64) << 32 | paths[:, k + 1] for k in range(1, DEPTH, 2)]
    order = np.lexsort((*reversed(pairs), paths[:, 0]))
    paths, weights = paths[order], weights[order]
    *_, first = beginnings(paths)
    return paths[first], np.add.reduceat(weights, first) if len(first) else weights


def beginnings(paths: np.ndarray) -> Iterable[np.ndarray]:
    """For each length from 1 on, where in sorted ``paths`` a new beginning of
    that length starts."""
    new = np.arange(len(paths)) == 0
    for column in paths.T:
        new[1:] |= column[1:] != column[:-1]
        yield np.flatnonzero(new)


class Transducer(NamedTuple):
    """Arcs level by level: their symbols, how many arcs follow each of them,
    and the weights of the last ones."""

    labels: list[np.ndarray]
    fans: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray, weights: np.ndarray) -> Transducer:
        """From sorted, distinct paths: each adds arcs only from where it leaves
        the path before it."""
        starts = list(beginnings(paths))
        fans = [
            np.diff(np.searchsorted(below, np.append(above, len(paths)))) for above, below in zip(starts, starts[1:])
        ]
        return cls([paths[s, k] for k, s in enumerate(starts)], fans, weights)

    def paths(self) -> np.ndarray:
        columns = [self.labels[0]]
        for fan, label in zip(self.fans, self.labels[1:]):
            columns = [np.repeat(c, fan) for c in columns] + [label]
        return np.stack(columns, axis=1)

    def pack(self, alphabet: pa.Array) -> tuple[bytes, int]:
        """The automaton with the symbols of ``alphabet`` that it uses,
        compressed, and its size before that."""
        used, at = np.unique(np.concatenate(self.labels), return_inverse=True)
        symbols = alphabet.take(pa.array(used)).cast(pa.binary())
        sizes = [len(used), *map(len, self.labels)]
        numbers = np.concatenate([sizes, pc.binary_length(symbols), at, *self.fans, self.weights]).astype("<u4")
        raw = np.uint32(len(numbers)).tobytes() + numbers.tobytes() + b"".join(symbols.to_numpy(zero_copy_only=False))
        return pa.compress(raw, "zstd", asbytes=True), len(raw)

    @classmethod
    def unpack(cls, packed: bytes, size: int) -> tuple[pa.Array, Transducer]:
        """The symbols in use, and the automaton over their places in that array."""
        raw = pa.decompress(packed, size, "zstd")
        count = int(np.frombuffer(raw, "<u4", 1)[0])
        numbers = np.frombuffer(raw, "<u4", count, 4).astype(np.int64)
        used, *sizes = numbers[: DEPTH + 1].tolist()
        lengths, *parts, weights = np.split(numbers[DEPTH + 1 :], np.cumsum([used, *sizes, *sizes[:-1]]))
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        symbols = pa.StringArray.from_buffers(used, pa.py_buffer(ends), raw[4 * count + 4 :])
        return symbols, cls(parts[:DEPTH], parts[DEPTH:], weights)
