"""Removing long passages that occur more than once in a corpus.

A window is a run of 35 words.  Every word covered by a window whose word
sequence also starts somewhere else, in this or another document, goes.

1. Each window is represented by its smallest 8-word hash.  Equal windows have
   equal representatives at different places, so a count-min sketch of the
   representatives never counts a window too low.  Neighbouring windows mostly
   share theirs, which leaves about a fifteenth of the values to count.
2. Only windows that the merged sketch estimates as repeated are grouped, and
   those that really occur once drop out.  Words are compared by a 64-bit hash
   of the window: among a billion such windows, two different ones share it
   with a chance of about 3%.
3. The places of the rest return to their texts, which lose those words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import sketch
from shelfcast.llm.columns import add_column, free_name
from shelfcast.llm.words import BLANKS, Words, covered, slices, sliding, split_words, whole_windows, window_hashes
from shelfcast.sources.tables import read_table

WINDOW = 35
GRAM = 8
#: Cells per sketch row, as a power of two.  The broadcast sketch takes
#: ``2 ** bits / 4`` bytes.  A fuller sketch lets more single windows through
#: to the exact grouping, which costs time but changes no result.
SKETCH_BITS = 27

_RESULT = "struct<n_words:bigint,n_removed:bigint,text:string>"


def _representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hashes, each window's smallest one, and which windows are whole."""
    grams, whole = window_hashes(words.hashes, GRAM), whole_windows(words, window)
    return grams, sliding(np.minimum, grams, window - GRAM + 1) if len(whole) else grams[:0], whole


def _chosen(words: Words, window: int) -> np.ndarray:
    """The gram at each place that represents at least one window."""
    grams, least, whole = _representatives(words, window)
    span = window - GRAM
    edge = np.zeros(span, np.uint64)
    reach = sliding(np.maximum, np.concatenate([edge, np.where(whole, least, np.uint64(0)), edge]), span + 1)
    return grams[reach == grams] if len(whole) else grams[:0]


def _without(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts with their remaining words joined by single spaces."""
    kept = np.flatnonzero(~gone)
    text = words.text_of()[kept]
    n = len(words.data)
    steps = np.zeros(n + 1, np.int8)
    steps[words.start[kept]] += 1
    steps[words.end[kept]] -= 1
    inside = np.cumsum(steps[:n], dtype=np.int8).astype(bool)
    followed = np.flatnonzero(text[1:] == text[:-1])
    data, gaps = words.data.copy(), words.end[kept[followed]]
    data[gaps] = 0x20
    inside[gaps] = True
    sizes = (words.end - words.start)[kept]
    sizes[followed] += 1
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, sizes, len(words.first) - 1).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[inside])).cast(pa.string())


def remove_repeated_text(docs: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS, into: str = "deduplicated") -> DataFrame:
    """``docs`` without ``text``, with a struct column ``into``: n_words,
    n_removed and the remaining text, its words joined by single spaces.

    Windows are judged on the input, so every copy of a repeated passage goes,
    the first one too.  A null or empty text has no words and stays empty; a
    text of fewer than 35 words loses nothing; repeated rows count as copies.
    An older column called ``into`` is replaced.
    """
    spark, texts = docs.sparkSession, docs.select("text").filter(F.col("text").isNotNull())

    def count(batches):
        for batch in batches:
            for _, part in slices(batch.column("text")):
                yield sketch.partial_sketch(_chosen(split_words(part, BLANKS), window), sketch_bits)

    repeated = spark.sparkContext.broadcast(
        sketch.repeated_cells(texts.mapInArrow(count, "cell bigint, n bigint"), sketch_bits)
    )

    def estimated(batches):
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for at, part in slices(batch.column("text")):
                words = split_words(part, BLANKS)
                _, least, whole = _representatives(words, window)
                starts = np.flatnonzero(whole & sketch.maybe_repeated(least, sketch_bits, repeated.value))
                text = words.text_of()[starts]
                columns = window_hashes(words.hashes, window)[starts].view(np.int64), keys[at + text]
                columns += ((starts - words.first[text]).astype(np.int32),)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["window", "text_key", "at"])

    keyed = texts.select(F.xxhash64("text").alias("text_key"), "text")
    windows = keyed.mapInArrow(estimated, "window bigint, text_key bigint, at int")
    several = windows.groupBy("window").count().filter("count > 1")
    key, places = free_name(docs, "text_key"), free_name(docs, "places")
    found = windows.join(several, "window", "left_semi").groupBy(F.col("text_key").alias(key)).agg(F.collect_set("at").alias(places))

    def cut(batch: pa.RecordBatch) -> pa.Array:
        parts, starts = [], batch.column(places)
        for at, part in slices(batch.column("text")):
            words = split_words(part, BLANKS)
            mine = starts.slice(at, len(part))
            counts = mine.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            gone = covered(np.repeat(words.first[:-1], counts) + mine.flatten().to_numpy(), window, len(words.hashes))
            removed = np.bincount(words.text_of(), gone, len(part)).astype(np.int64)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.first)), pa.array(removed), _without(words, gone)], names=["n_words", "n_removed", "text"]
            ))
        return pa.concat_arrays(parts)

    joined = docs.drop(into).withColumn(key, F.xxhash64("text")).join(found, key, "left")
    return add_column(joined, into, _RESULT, cut, ("text", key, places))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a
    digest of what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    value = F.col("deduplicated")
    return remove_repeated_text(docs).select(
        "doc_id", value["n_words"].alias("n_words"), value["n_removed"].alias("n_removed"),
        F.sha2(value["text"].cast("binary"), 256).alias("kept_sha256"),
    )
