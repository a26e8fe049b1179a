"""Writers for predictions and derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


#: Quotes are doubled and outer spaces kept, so that text reads back as it was.
TEXT_AS_IS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_predictions(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    prediction: str = "prediction",
    header: bool = False,
    mode: str = "error",
) -> None:
    """Write ``keys`` and the prediction as CSV part files into a new folder.

    The default mode refuses an existing path, so a rerun never mixes or
    replaces earlier output.  Doubles are printed in their shortest
    round-trip form, so reading the files back gives the same values.
    """
    df.select(*keys, prediction).write.mode(mode).option("header", header).options(**TEXT_AS_IS).csv(path)


def read_predictions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headerless prediction folder back with an explicit schema."""
    return spark.read.schema(schema).option("header", False).option("multiLine", True).options(**TEXT_AS_IS).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as parquet and return the written table, read back.

    Reading back cuts the lineage: later jobs start from the stored files."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
