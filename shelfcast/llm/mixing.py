"""Mixing documents of several sources to target shares of words.

Each source gets a target number of words.  Its documents are put in a random
but repeatable order by hashed keys, running word counts are taken along that
order, and the source is cut where they reach the target.  A source whose
target exceeds its size is repeated, up to three times.

The order is cut into key ranges.  Sums per source and range give each range
its start, and running sums within the ranges do the rest, so that a source of
any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import free_name
from shelfcast.session import shared_root
from shelfcast.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be used.
MAX_EPOCHS = 3
#: Key ranges per source; each should fit a task.
RANGES = 4096

_WORD = r"[^\x20\x09-\x0D]+"


def share_words(sizes: list[int], weights: list[float], most: float = MAX_EPOCHS) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``most`` times
    its size, and the excess goes to the others by weight."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, n in enumerate(sizes) if n]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def mix_sources(docs: DataFrame, weights=WEIGHTS, seed: int = 0) -> DataFrame:
    """(doc_id, row_key, source, size, source_size, target, taken) per row.

    ``size`` counts the words of the text (null or empty: 0), ``target`` is the
    source's number of words and ``taken`` how many the mix takes from this
    document, repeats counted.  Only the document at the cut is taken in part,
    so each source's taken words are its target, rounded.  Sources follow in
    code point order, a null source last.  Repeated rows are separate
    documents.  The result depends on rows and ``seed`` alone.  One row per
    source reaches the driver.
    """
    spark = docs.sparkSession
    shared_root(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "source", size.alias("size")).checkpoint()
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, (r[0] or "").encode()))
    shares = share_words([r[1] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    targets = spark.createDataFrame(
        [(r[0], r[1], t) for r, t in zip(totals, shares)], "of_source string, source_size bigint, target double"
    )

    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "row_key")).withColumn("range", F.floor(F.col("key") / (2.0**64 / RANGES)))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("at_source"), F.col("range").alias("at_range"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("range") == F.col("at_range")))
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    budget = F.round("target").cast("long")
    epochs = F.expr("if(source_size = 0, 0, cast(round(target) AS bigint) div source_size)")
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("earlier")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "row_key", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_corpus(docs: DataFrame, weights=WEIGHTS, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with a column ``taken_words``: how
    many of their words it takes, repeats counted."""
    key, taken = free_name(docs, "row_key"), "taken_words"
    mix = mix_sources(docs, weights, seed).filter("taken > 0")
    chosen = mix.groupBy(F.col("row_key").alias(key)).agg(F.sum("taken").alias(taken))
    rows = docs.drop(taken).withColumn(key, F.xxhash64("doc_id", "text"))
    return rows.dropDuplicates([key]).join(chosen, key).drop(key)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
