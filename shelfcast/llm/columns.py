"""Adding a column computed from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_column(
    rows: DataFrame, name: str, kind: str, compute: Callable[[pa.RecordBatch], pa.Array], without: tuple[str, ...] = ()
) -> DataFrame:
    """``rows`` with a column ``name`` of SQL type ``kind``, one value per row.

    ``compute`` sees every column but an older one called ``name``, which is
    replaced.  Columns named in ``without`` are read but not returned.
    """
    rows = rows.drop(name)
    gone = {x.lower() for x in without}
    kept = [x for x in rows.columns if x.lower() not in gone]
    schema = T.StructType([*(rows.schema[x] for x in kept), T.StructField(name, T.StructType.fromDDL(f"x {kind}")["x"].dataType)])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), compute(batch)], names=[*kept, name])

    return rows.mapInArrow(run, schema)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {x.lower() for x in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hex_of_list(values) -> F.Column:
    """Lower-case SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)
