"""Reading the retail tables and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Path, time of change and length of every file of a table.  No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return files.load(f"{base_dir.rstrip('/')}/{name}.parquet").select("path", "modificationTime", "length")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header line.  Types are inferred from the data unless a
    schema is given; inference costs one extra pass over the files, so pass a
    schema for large inputs.  RFC 4180 quoting is honoured and an empty field
    reads as null."""
    reader = spark.read.option("header", True).option("multiLine", False).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_columns(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """The columns named in ``columns``, of the types given there, from CSV files
    with a header.  Their order in the file doesn't matter, other columns are
    not kept, and one that is missing is an error; so is a file whose header differs
    from the others'.

    Text reads as it was written: commas, quotes, line breaks and outer spaces
    survive, and nothing is taken for a number on the way.  An empty text is null, and so
    is a value that its type can't hold.  As fields may hold line breaks, one task reads
    each file; large inputs should come in many."""
    options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False, "nullValue": "", "emptyValue": ""}
    rows = spark.read.options(**options).csv(path)
    values = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in columns}
    return rows.select(*(v.alias(c) if columns[c] == "string" else F.trim(v).try_cast(columns[c]).alias(c) for c, v in values.items()))
