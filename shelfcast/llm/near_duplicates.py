"""Groups of documents whose sets of 5-word shingles overlap by 75% or more.

Two documents link when ``100 * |A n B| >= 75 * |A u B|``; a group is what
links connect.  The join is exact and never lists all pairs of a group:

1. Documents with equal sets form one class, named by a hash of the set.
2. Shingles are ordered by how often they occur, rare ones first, and the first
   35% of each set are indexed.  Sets that link share a thirteenth of their
   size there, so a set with fewer shingles in shared index lists links with none.
3. In each index list of the remaining sets the class with the smallest name
   is the pivot.  All classes that share a list with a pivot form its
   neighbourhood; any two sets that can link are in a common one.  As they
   share many lists, each set may leave the neighbourhoods that it owes to a
   few lists only, up to half of what a link needs less one: the others still
   hold a common one.
4. A neighbourhood is compared in blocks: the sparse product of two incidence
   matrices (sets by shingles) gives all overlaps of a block at once, and pairs
   below the overlap that their sizes demand are dropped.  The pivot is part
   of every block.  Across the blocks of a large neighbourhood only those
   members are compared that do not link with the pivot.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm import sketch
from shelfcast.llm.columns import add_column, free_name
from shelfcast.llm.components import components
from shelfcast.llm.words import BLANKS, Words, mix, slices, split_words, window_hashes
from shelfcast.session import release_shuffles, shared_root
from shelfcast.sources.tables import read_table

SHINGLE = 5
#: Shingle frequencies are counted in a table of this many cells (a power of
#: two), which is broadcast.  It only orders shingles, so collisions cost time
#: but change no result.
FREQUENCY_BITS = 18
#: Sets on either side of one matrix product.
BLOCK_SETS = 256

_LIST_BITS = 27
_COLUMNS = 4096


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer than five words
    has its whole word sequence as one, a text without words has none."""
    runs, out = window_hashes(words.hashes, SHINGLE), []
    for first, past in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = past - first
        out.append(np.unique(runs[first : past - SHINGLE + 1]) if n >= SHINGLE else window_hashes(words.hashes[first:past], n or 1))
    return out


def _class_of(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles, 3).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _sets(batches):
    """(class, shingles) of every text that has words."""
    for batch in batches:
        for _, part in slices(batch.column("text")):
            for shingles in shingle_sets(split_words(part, BLANKS, lower=True)):
                if len(shingles):
                    yield _class_of(shingles), shingles


def _in_batches(rows, names: list[str], size: int = 1 << 18):
    """Arrow batches from tuples of equally long NumPy arrays."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[0])
        if n >= size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names=names)
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names=names)


def _frequency_ranks(texts: DataFrame) -> np.ndarray:
    """For each cell, how many shingles of all sets fall into it, as a rank on
    a logarithmic scale."""
    width = 1 << FREQUENCY_BITS

    def count(batches):
        total, rows = np.zeros(width, np.int64), _sets(batches)
        while held := [x[1] for x in islice(rows, 1000)]:
            total += np.bincount(_cells(np.concatenate(held)), minlength=width)
        return total

    return (1000 * np.log2(1 + sketch.summed(texts, count, width))).astype(np.uint16)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _rarest(shingles: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first 35% of a sorted set, by frequency and then by value.

    Sets that link have 75% of either in common, so the first tenth (of the
    smaller one's size) of what they share lies in this part of both.
    """
    n = len(shingles)
    order = np.argsort(rank[_cells(shingles)], kind="stable")
    return shingles[order[: n + -(-10 * n // 100) - -(-75 * n // 100)]].view(np.int64)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    sides = [(np.repeat(np.arange(len(x)), [len(s) for s in x]), np.concatenate(x)) for x in (left, right)]
    shared = np.intersect1d(sides[0][1], sides[1][1])
    out = np.zeros((len(left), len(right)), np.int64)
    places = []
    for row, shingles in sides:
        at = np.minimum(np.searchsorted(shared, shingles), max(len(shared) - 1, 0))
        kept = shared[at] == shingles if len(shared) else np.zeros(len(at), bool)
        order = np.argsort(at[kept], kind="stable")
        places.append((row[kept][order], at[kept][order]))
    for first in range(0, len(shared), _COLUMNS):
        blocks = []
        for (row, at), sets in zip(places, (left, right)):
            a, b = np.searchsorted(at, [first, first + _COLUMNS])
            block = np.zeros((len(sets), _COLUMNS), np.float32)
            block[row[a:b], at[a:b] - first] = 1
            blocks.append(block)
        out += (blocks[0] @ blocks[1].T).astype(np.int64)
    return out


def _linked(overlap, n, m):
    return 100 * overlap >= 75 * (n + m - overlap)


def _table(a: list[int], b: list[int | None], pivot: int) -> pa.Table:
    return pa.table({"pivot": pa.array([pivot] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _all_links(left: pa.Table, right: pa.Table) -> np.ndarray:
    sets = [[np.asarray(x.values) for x in t["shingles"]] for t in (left, right)]
    n, m = (np.array([len(x) for x in s]) for s in sets)
    return _linked(_overlaps(*sets), n[:, None], m[None, :])


def _links_within(key: tuple, block: pa.Table) -> pa.Table:
    """Links that connect what links within a block, which holds the pivot
    too.  A row without b names a stranger: it does not link with the pivot."""
    pivot, names, links = key[0].as_py(), block["class"].to_pylist(), _all_links(block, block)
    near = links[names.index(pivot)]
    a, b = [x for x, y in zip(names, near) if not y], [None] * int((~near).sum())
    group, waiting = near.copy(), near.copy()
    a += [x for x, y in zip(names, near) if y]
    b += [pivot] * int(near.sum())
    while not group.all() or waiting.any():
        if not waiting.any():
            waiting[np.flatnonzero(~group)[0]] = group[np.flatnonzero(~group)[0]] = True
        for i in np.flatnonzero(waiting):
            waiting[i] = False
            new = np.flatnonzero(links[i] & ~group)
            group[new] = waiting[new] = True
            a += [names[j] for j in new]
            b += [names[i]] * len(new)
    return _table(a, b, pivot)


def _links_across(key: tuple, block: pa.Table) -> pa.Table:
    """Links between strangers and members of other blocks.  All members near
    the pivot are connected, so one link to them suffices, and so does one to each
    group of strangers that earlier rows have joined."""
    pivot, strangers, members = key[0].as_py(), block.filter(block["row"]), block.filter(pc.invert(block["row"]))
    if not len(strangers) or not len(members):
        return _table([], [], pivot)
    links, near = _all_links(strangers, members), members["near"].to_numpy()
    names, others = strangers["class"].to_pylist(), members["class"].to_pylist()
    a, b, joined = [], [], np.arange(len(others))
    for i, name in enumerate(names):
        groups = np.unique(joined[links[i] & ~near])
        joined[np.isin(joined, groups)] = groups[0] if len(groups) else 0
        own = [pivot] * bool((links[i] & near).any()) + [others[j] for j in groups]
        a += [name] * len(own)
        b += own
    return _table(a, b, pivot)


def _links(texts: DataFrame) -> DataFrame:
    """(a, b): pairs of classes whose links connect all that link."""
    context = texts.sparkSession.sparkContext
    frequency = context.broadcast(_frequency_ranks(texts))

    def index(batches):
        rows = ((x, np.full(len(x), name)) for name, shingles in _sets(batches) for x in [_rarest(shingles, frequency.value)])
        yield from _in_batches(rows, ["shingle", "class"])

    def shared_lists(lists: DataFrame) -> DataFrame:
        return lists.groupBy("shingle").agg(F.min("class").alias("pivot"), F.max("class").alias("last")).filter("pivot < last")

    shared = shared_lists(texts.mapInArrow(index, "shingle bigint, class bigint")).select("shingle")
    shared = context.broadcast(sketch.marked_cells(shared, _LIST_BITS))
    release_shuffles()

    def candidates(batches):
        """Each class that has enough shared lists, once a task."""
        seen, rows = set(), _sets(batches)
        while some := list(islice(rows, 500)):
            held = []
            for name, shingles in some:
                if name not in seen:
                    first = _rarest(shingles, frequency.value)
                    first = first[sketch.maybe_repeated(first.view(np.uint64), _LIST_BITS, shared.value)]
                    if 40 * len(first) >= 3 * len(shingles):
                        seen.add(name)
                        held.append((name, shingles.view(np.int64), first))
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*held)], names=["class", "shingles", "lists"])

    sets = texts.mapInArrow(candidates, "class bigint, shingles array<bigint>, lists array<bigint>")
    sets = sets.groupBy("class").agg(F.first("shingles").alias("shingles"), F.first("lists").alias("lists")).checkpoint()
    release_shuffles()
    lists = sets.select("class", F.size("shingles").alias("n"), F.explode("lists").alias("shingle"))
    support = lists.join(shared_lists(lists).drop("last"), "shingle").groupBy("class", "n", "pivot").count()
    weaker = F.sum("count").over(Window.partitionBy("class").orderBy("count", "pivot").rowsBetween(Window.unboundedPreceding, 0))
    kept = support.withColumn("weaker", weaker).filter("80 * weaker > 3 * n - 40").select("pivot", "class")
    around = kept.unionAll(kept.select("pivot", "pivot")).distinct().checkpoint()
    del lists, support, kept
    release_shuffles()
    sets = sets.drop("lists")
    sizes = around.groupBy("pivot").count().filter("count > 1").select("pivot", F.ceil(F.col("count") / BLOCK_SETS).alias("blocks"))
    own_block = "pmod(xxhash64(class), blocks)"
    placed = around.join(sizes, "pivot").selectExpr(
        "pivot", "class", f"explode(if(class = pivot, sequence(0, blocks - 1), array({own_block}))) AS block"
    )
    result = "pivot bigint, a bigint, b bigint"
    within = placed.join(sets, "class").groupBy("pivot", "block").applyInArrow(_links_within, result).checkpoint()
    release_shuffles()

    strangers = within.filter("b is null").select("pivot", F.col("a").alias("class")).distinct()
    counts = strangers.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("rows"))
    large = around.join(sizes.filter("blocks > 1").join(counts, "pivot"), "pivot")
    large = large.join(strangers.withColumn("far", F.lit(True)), ["pivot", "class"], "left").join(sets, "class")
    columns = ["pivot", "class", "shingles", "far is null AS near"]
    left = large.filter("far").selectExpr(*columns, "true AS row", "pmod(xxhash64(class), rows) AS i", "explode(sequence(0, blocks - 1)) AS j")
    right = large.selectExpr(*columns, "false AS row", "explode(sequence(0, rows - 1)) AS i", f"{own_block} AS j")
    across = left.unionByName(right).groupBy("pivot", "i", "j").applyInArrow(_links_across, result)
    return within.filter("b is not null").unionAll(across).select("a", "b")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach.  A text without
    words has no shingles, links with nothing and is its own component.
    Repeated rows link like any equal texts.  A null doc_id only names a
    component whose ids are all null.  ``row_key`` is a hash of id and text.
    """
    shared_root(docs.sparkSession)

    def measure(batch: pa.RecordBatch) -> pa.Array:
        names, sizes = [], []
        for _, part in slices(batch.column("text")):
            for shingles in shingle_sets(split_words(part, BLANKS, lower=True)):
                names.append(_class_of(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
        return pa.StructArray.from_arrays([pa.array(names, pa.int64()), pa.array(sizes, pa.int64())], names=["class", "n"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    measured = add_column(keyed, "shingles", "struct<class:bigint,n:bigint>", measure, ("text",)).select(
        "doc_id", "row_key", F.col("shingles.class").alias("class"), F.col("shingles.n").alias("n_shingles")
    ).checkpoint()
    groups = components(_links(docs.select("text").filter("text is not null"))).withColumnRenamed("node", "class")
    classes = measured.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    classes = classes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("class", "component_id")
    return measured.join(named, "class", "left").select(
        "doc_id", "row_key", "n_shingles", F.expr("if(class is null, doc_id, component_id)").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its
    own columns.  A document without words is a group of its own.  Of rows
    that repeat both id and text, one stays.

    Most rows neither leave nor repeat.  A broadcast sketch of fixed size finds
    those that might, and only their texts are shuffled to be judged exactly.
    """
    key, stays = free_name(docs, "row_key"), free_name(docs, "stays")
    rows = group_near_duplicates(docs).groupBy(F.col("row_key").alias(key))
    judged = rows.agg(F.max(F.expr("doc_id <=> component_id")).alias(stays), F.count("*").alias("copies"))
    judged = judged.filter(~F.col(stays) | (F.col("copies") > 1)).drop("copies").checkpoint()
    marked = docs.sparkSession.sparkContext.broadcast(sketch.marked_cells(judged.select(key), _LIST_BITS))

    def only(doubtful: bool):
        def run(batches):
            for batch in batches:
                found = sketch.maybe_repeated(batch.column(key).to_numpy().view(np.uint64), _LIST_BITS, marked.value)
                yield batch.filter(pa.array(found == doubtful))

        return run

    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    clear, doubtful = (keyed.mapInArrow(only(x), keyed.schema) for x in (False, True))
    doubtful = doubtful.join(judged, key, "left").filter(F.coalesce(stays, F.lit(True))).dropDuplicates([key])
    return clear.select(*docs.columns).unionAll(doubtful.select(*docs.columns))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates."""
    return group_near_duplicates(read_table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id")
