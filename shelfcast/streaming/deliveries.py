"""Ingesting delivered CSV files as they arrive.

The stream reads delivered lines ``(file_name, line_number, line)``; the file
source hands over whole landed files, each holding whole deliveries, in
arrival order.  Every micro-batch is parsed exactly as the batch ingest
parses it.  Deliveries already ingested by an earlier batch are skipped, so a
file that arrives again under the same name is not ingested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.deliveries import classify_lines, parse_deliveries
from shelfcast.streaming.sinks import read_batches, run_to_end, write_batch

LINES_SCHEMA = "file_name string, line_number bigint, line string"


def lines_from_text(files: DataFrame, root: str) -> DataFrame:
    """Lines of whole CSV files read with ``wholetext``: the file name is the
    path below ``root``, line numbers count from 1, and each line keeps any
    carriage return."""
    prefix = root.rstrip("/") + "/"
    path = F.regexp_replace(F.col("_metadata.file_path"), "^file:(//)?", "")
    name = F.expr(f"substring(regexp_replace(_metadata.file_path, '^file:(//)?', ''), {len(prefix) + 1})")
    name = F.when(path.startswith(prefix), name).otherwise(path)
    body = F.regexp_replace(F.col("value"), "\\n\\z", "")
    return files.select(name.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_number"), "line")


def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of lines and write rows, quarantine and the file log."""
    done = read_batches(spark, f"{out_dir}/files", before=batch_id)
    if done is not None:
        lines = lines.join(done.select("file_name"), "file_name", "left_anti")
    lines = lines.dropDuplicates(["file_name", "line_number"]).persist()
    classified = classify_lines(lines).persist()
    try:
        good, bad = parse_deliveries(lines, classified)
        write_batch(good, f"{out_dir}/rows", batch_id)
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        write_batch(lines.select("file_name").distinct(), f"{out_dir}/files", batch_id)
    finally:
        classified.unpersist()
        lines.unpersist()


def delivery_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1, text_files: bool = False):
    """Run the ingest over everything landed so far and stop; rerun to continue."""
    if text_files:
        src = (spark.readStream.format("text").option("wholetext", True)
               .option("recursiveFileLookup", True)
               .option("maxFilesPerTrigger", files_per_batch).load(landing_dir))
        src = lines_from_text(src.select("value", "_metadata"), landing_dir)
    else:
        src = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = src.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out_dir))
    return run_to_end(writer, checkpoint_dir)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rows")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine")
