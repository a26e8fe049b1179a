"""Counts over all rows in tables of fixed size, merged on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import mix

#: Tables of counts are merged in this many pieces.
PIECES = 64
#: Rows of the sketch.
DEPTH = 2


def cells_of(values: np.ndarray, bits: int) -> np.ndarray:
    """The cells of each value, one line per sketch row of ``2 ** bits`` cells."""
    return np.stack([(mix(values, 7 + row) >> np.uint64(64 - bits)) + np.uint64(row << bits) for row in range(DEPTH)])


def partial_sketch(values: np.ndarray, bits: int) -> pa.RecordBatch:
    """The non-zero cells of the sketch of some values, with their counts."""
    cells, counts = np.unique(cells_of(values, bits), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["cell", "n"])


def repeated_cells(partials: DataFrame, bits: int) -> np.ndarray:
    """Merge partial sketches; a bit per cell, set where the count exceeds one.

    The merge runs on the executors.  What reaches the driver is bounded by
    the sketch: ``DEPTH * 2 ** bits / 8`` bytes of bits.
    """
    merged = partials.groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1")
    packed = merged.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("set"))
    got = packed.toArrow()
    out = np.zeros((DEPTH << bits) >> 6, np.int64)
    out[got["word"].to_numpy()] = got["set"].to_numpy()
    return out.view(np.uint64)


def marked_cells(values: DataFrame, bits: int) -> np.ndarray:
    """The cells of all values of a bigint column, marked as if each had occurred
    twice; ``maybe_repeated`` then finds them all."""

    def twice(batches):
        for batch in batches:
            yield partial_sketch(np.repeat(batch.column(0).to_numpy().view(np.uint64), 2), bits)

    return repeated_cells(values.mapInArrow(twice, "cell bigint, n bigint"), bits)


def maybe_repeated(values: np.ndarray, bits: int, repeated: np.ndarray) -> np.ndarray:
    """False only for values that the sketch saw at most once."""
    out = np.ones(len(values), bool)
    for cells in cells_of(values, bits):
        out &= (repeated[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)
    return out


def summed(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], width: int) -> np.ndarray:
    """The sum over all partitions of what ``count`` returns for each: a vector
    of ``width`` integers, a multiple of ``PIECES``."""

    def partial(batches):
        pieces = count(batches).astype(np.int64).reshape(PIECES, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([x.tobytes() for x in pieces])], names=["piece", "counts"])

    def merge(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in part["counts"])
        return pa.table({"piece": part["piece"][:1], "counts": pa.array([total.tobytes()])})

    schema = "piece int, counts binary"
    out = np.zeros((PIECES, width // PIECES), np.int64)
    for row in rows.mapInArrow(partial, schema).groupBy("piece").applyInArrow(merge, schema).collect():
        out[row.piece] = np.frombuffer(row.counts, np.int64)
    return out.ravel()
