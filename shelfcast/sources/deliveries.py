"""Parsing delivered CSV files that arrive as ``(file_name, line_number, line)`` rows.

Each line loses one leading byte-order mark and one trailing carriage
return.  Line 1 of a file is its header, which decides the file's kind
(``train`` when it ends with the target column) and the field positions.
Fields follow RFC 4180 quoting and an empty field is null.  Blank lines and
repeated headers are skipped.  A data line is good when its quotes close,
its field count equals the header's, and each numeric field is empty or a
decimal number after trimming spaces; any other line is quarantined with the
first reason that applies.

Everything is built from Spark SQL string functions (Java regular
expressions), so parsing runs in generated code on the executors.  Each
line meets its file's header through a join on ``file_name``; adaptive
execution broadcasts the header table when it is small and splits a hot
file's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of delivered files, as written in their headers, and the
# lower-case names of the parsed columns.
TARGET_FIELD = "Item_Outlet_Sales"
TEXT_FIELDS = ("Item_Identifier", "Item_Type", "Outlet_Identifier", "Outlet_Location_Type", "Outlet_Type")
NUMBER_FIELDS = ("Item_Visibility", "Item_MRP", "Item_Outlet_Sales")
PARSED_ORDER = (
    "Item_Identifier", "Item_Visibility", "Item_Type", "Item_MRP", "Outlet_Identifier",
    "Outlet_Location_Type", "Outlet_Type", "Item_Outlet_Sales",
)

# One RFC 4180 field after a comma: a quoted field with doubled quotes inside, or
# anything up to the next comma.  Lines are matched with a comma before them, so
# that an empty first field is found like any other.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

PARSED_SCHEMA = (
    "file_name string, line_number bigint, kind string, item_identifier string, "
    "item_visibility double, item_type string, item_mrp double, outlet_identifier string, "
    "outlet_location_type string, outlet_type string, item_outlet_sales double"
)


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\\r\\z", "")


def split_fields(line: Column) -> Column:
    """RFC 4180 fields of a line whose quotes all close; quoted fields are
    unquoted, doubled quotes undoubled, and empty fields become null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def is_decimal(text: Column) -> Column:
    return F.trim(text).rlike(DECIMAL_PATTERN)


def _field(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(fields, F.greatest(pos, F.lit(1))))


def classify_lines(deliveries: DataFrame) -> DataFrame:
    """Every non-skipped data line with its file's header fields, kind,
    parsed fields and ``reason`` (null for a good line).

    Lines are tokenised before they meet their header, so the fields are
    computed once per line and later steps refer to them as a column."""
    lines = deliveries.select("file_name", "line_number", "line", clean_line(F.col("line")).alias("text"))
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name", F.col("text").alias("header_text"),
        split_fields(F.col("text")).alias("header"),
    )
    quotes = F.length(F.col("text")) - F.length(F.regexp_replace(F.col("text"), '"', ""))
    # Text after a closing quote belongs to no field, so the fields fall short of the line.
    line = F.concat(F.lit(","), F.col("text"))
    whole = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), F.lit(0))
    tokens = (
        lines.where((F.col("line_number") > 1) & (F.trim(F.col("text")) != ""))
        .withColumn("open_quote", ((quotes % 2) == 1) | (F.array_join(whole, "") != line))
        .withColumn("fields", F.when(~F.col("open_quote"), split_fields(F.col("text"))))
    )
    data = tokens.join(headers, "file_name").where(F.col("text") != F.col("header_text"))
    data = data.withColumn(
        "kind", F.when(F.element_at("header", -1) == TARGET_FIELD, F.lit("train")).otherwise(F.lit("score"))
    )
    bad_number = F.lit(False)
    for name in NUMBER_FIELDS:
        v = _field(F.col("fields"), F.col("header"), name)
        bad_number = bad_number | (v.isNotNull() & ~is_decimal(v))
    reason = (
        F.when(F.col("open_quote"), F.lit("open_quote"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    return data.withColumn("reason", reason)


def _typed(data: DataFrame) -> DataFrame:
    cols = []
    for name in PARSED_ORDER:
        v = _field(F.col("fields"), F.col("header"), name)
        if name in NUMBER_FIELDS:
            v = F.when(v.isNotNull(), F.trim(v)).try_cast("double")
        cols.append(v.alias(name.lower()))
    return data.select("file_name", "line_number", "kind", *cols)


def parse_deliveries(deliveries: DataFrame, classified: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parsed good lines (``PARSED_SCHEMA``) and quarantined lines
    ``(file_name, line_number, reason, line)``; pass ``classified`` (e.g. a
    persisted ``classify_lines`` result) to parse only once for both."""
    if classified is None:
        classified = classify_lines(deliveries)
    good = _typed(classified.where(F.col("reason").isNull()))
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_number", "reason", "line")
    return good, bad


def infer_file_types(deliveries: DataFrame) -> DataFrame:
    """Per file and header column: the type a header-and-infer CSV read would
    give (``int``, ``double`` or ``string``) from the file's good lines, and
    the non-null count.  Values are trimmed; empty values are ignored."""
    classified = classify_lines(deliveries)
    headers = (
        deliveries.where(F.col("line_number") == 1)
        .select("file_name", F.posexplode(split_fields(clean_line(F.col("line")))).alias("pos", "column_name"))
    )
    good = classified.where(F.col("reason").isNull()).select(
        "file_name", F.posexplode("fields").alias("pos", "value"))
    v = F.trim(F.col("value"))
    present = F.col("value").isNotNull() & (v != "")
    is_int = v.rlike(INTEGER_PATTERN) & F.expr("try_cast(trim(value) as int)").isNotNull()
    is_num = v.rlike(DECIMAL_PATTERN)
    stats = good.groupBy("file_name", "pos").agg(
        F.sum(F.when(present, 1).otherwise(0)).cast("bigint").alias("non_null_count"),
        F.sum(F.when(present & ~is_int, 1).otherwise(0)).alias("_not_int"),
        F.sum(F.when(present & ~is_num, 1).otherwise(0)).alias("_not_num"),
    )
    j = headers.join(stats, ["file_name", "pos"], "left")
    nn = F.coalesce(F.col("non_null_count"), F.lit(0)).cast("bigint")
    inferred = (
        F.when(nn == 0, F.lit("string"))
        .when(F.col("_not_int") == 0, F.lit("int"))
        .when(F.col("_not_num") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return j.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("column_position"),
        F.coalesce("column_name", F.lit("")).alias("column_name"),
        inferred.alias("inferred_type"), nn.alias("non_null_count"),
    )


def type_drift(file_types: DataFrame) -> DataFrame:
    """Per column name: files having it, the sorted distinct inferred types, and
    whether more than one occurs."""
    return file_types.groupBy("column_name").agg(
        F.countDistinct("file_name").alias("files"),
        F.array_sort(F.collect_set("inferred_type")).alias("inferred_types"),
    ).withColumn("drifted", F.size("inferred_types") > 1)
