"""Finding and removing benchmark text in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased.  A benchmark item's windows are its runs of 13 consecutive words;
an item with fewer words is one window, an item without words has none.  The
hashes of all windows are broadcast, every window of every document is looked
up, and a hit counts only after its words were compared one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import add_column, free_name, hex_of_list
from shelfcast.llm.words import PUNCTUATION, Words, covered, slices, split_words, whole_windows, window_hashes
from shelfcast.sources.tables import read_table

WINDOW = 13
#: Benchmark text broadcast at once.  A larger benchmark is handled in blocks
#: of this size, each looked up in the same pass over the documents.
BLOCK_BYTES = 8 << 20

_FOUND = "struct<n_words:bigint,spans:array<struct<first:int,past:int>>,items:array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])
_FILTER_BITS = 22


def _phrase(words: Words, at: int, size: int) -> bytes:
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in range(at, at + size))


class _Index:
    """The windows of some benchmark items: sorted hashes by window size."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        self.ids = ids
        self.words = split_words(pa.array(texts, pa.string()).fill_null("").cast(pa.large_binary()), PUNCTUATION, lower=True)
        counts, item = np.diff(self.words.first), self.words.text_of()
        self.by_size = {}
        for size in sorted({min(int(n), window) for n in counts if n}):
            starts = np.flatnonzero(whole_windows(self.words, size))
            if size < window:
                starts = starts[counts[item[starts]] == size]
            hashes = window_hashes(self.words.hashes, size)[starts]
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_size[size] = (hashes[order], starts[order], item[starts[order]], seen)


def _look_up(words: Words, index: _Index) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words are hit, and by text the items found in it."""
    phrase = lru_cache(100_000)(lambda at, size: _phrase(index.words, at, size))
    text, hit, found = words.text_of(), np.zeros(len(words.hashes), bool), {}
    for size, (hashes, starts, items, seen) in index.by_size.items():
        mine = window_hashes(words.hashes, size)
        near = np.flatnonzero(seen[mine >> np.uint64(64 - _FILTER_BITS)] & whole_windows(words, size))
        low, high = np.searchsorted(hashes, mine[near], "left"), np.searchsorted(hashes, mine[near], "right")
        true = []
        for at, a, b in zip(near[high > low], low[high > low], high[high > low]):
            own = _phrase(words, at, size)
            same = [k for k in range(a, b) if phrase(starts[k], size) == own]
            if same:
                true.append(at)
                found.setdefault(text[at], set()).update(index.ids[items[k]] for k in same)
        if true:
            hit |= covered(np.array(true), size, len(hit))
    return hit, found


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"first": int(a), "past": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _merge(value: dict, hit: np.ndarray, items: set[str]) -> dict:
    for span in value["spans"]:
        hit[span["first"] : span["past"]] = True
    return value | {"spans": _runs(hit), "items": sorted({*value["items"], *items} - {None})}


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = True, into: str = "benchmark_text"
) -> DataFrame:
    """``docs`` with a struct column ``into``, which replaces an older one.

    ``n_words`` counts the document's words, ``spans`` lists the hit word
    ranges (end exclusive, in order) and ``items`` the benchmark items whose
    windows occur, as sorted strings.  A null or empty text has no words and
    no hits; repeated rows are each judged; an item without an id marks words
    but is not listed; an empty benchmark hits nothing.  ``benchmark`` needs
    the columns item_id and text.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").filter(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1

    def finder(index):
        def compute(batch: pa.RecordBatch) -> pa.Array:
            before = batch.column(earlier).to_pylist() if earlier in batch.schema.names else None
            out = []
            for at, texts in slices(batch.column("text")):
                words = split_words(texts, PUNCTUATION, lower=True)
                hit, found = _look_up(words, index.value)
                first = words.first
                for i in range(len(texts)):
                    value = {"n_words": int(first[i + 1] - first[i]), "spans": [], "items": []}
                    if before:
                        value |= {k: before[at + i][k] for k in ("spans", "items")}
                    out.append(_merge(value, hit[first[i] : first[i + 1]], found[i]) if i in found else value)
            return pa.array(out, _FOUND_ARROW)

        return compute

    found, earlier = docs.drop(into), free_name(docs, "earlier")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(_Index([r.id for r in rows], [r.text for r in rows], window))
        unread = () if keep_text or block < blocks - 1 else ("text",)
        found = add_column(found.withColumnRenamed(into, earlier), into, _FOUND, finder(index), (earlier, *unread))
    return found


def _n_hit(found: F.Column) -> F.Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, x: n + x["past"] - x["first"])


def _contaminated(found: F.Column) -> F.Column:
    """At least a twentieth of the words, and at least one, are hit."""
    return (_n_hit(found) > 0) & (20 * _n_hit(found) >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    name = free_name(docs, "benchmark_text")
    return find_benchmark_text(docs, benchmark, into=name).filter(~_contaminated(F.col(name))).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, base_dir, "benchmark"), keep_text=False)
    value = F.col("benchmark_text")
    return found.select(
        "doc_id", value["n_words"].alias("n_words"), _n_hit(value).alias("n_hit"), F.size(value["items"]).cast("long").alias("n_items"),
        hex_of_list(value["items"]).alias("items_sha256"), _contaminated(value).alias("contaminated"),
    )
