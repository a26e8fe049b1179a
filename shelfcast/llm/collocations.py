"""Phrases whose words occur together far more often than apart.

Counts are kept as stripes: the stripe of a prefix counts the words that follow
it.  One table of stripes holds all that is needed: an entry of 30 or more is a
phrase, the entries of the empty prefix are the words, and the largest entry
after a phrase tells whether a longer one subsumes it.

A phrase can only be frequent if its beginning and its end are.  So stripes are
built for prefixes of none, one, two and three words in turn, and each pass over
the texts counts only what follows frequent prefixes and ends in frequent phrases,
known from a sketch of fixed size that never misses one.  Tasks count their own texts
first.  The entries of a stripe are merged each on its own, so that not even the
stripe of the most common word has to fit into a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm import sketch
from shelfcast.llm.columns import add_column
from shelfcast.llm.words import byte_class, mix, slices, split_words
from shelfcast.session import shared_root
from shelfcast.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one around it has this share of its count, in percent.
SUBSUMED_PERCENT = 80
#: Phrases reported for each language.
TOP = 2000

#: Bits of the sketch of frequent phrases; a corpus with more than some ten million of
#: them needs more, or rare phrases are counted in vain.
SKETCH_BITS = 27
#: Shares in which each language's phrases are ranked before the final ranking.
_SHARES = 64

_ENDS = byte_class(*((ord(x), ord(x)) for x in ".,;:!?"), (0x0A, 0x0D))
_GAPS = _ENDS | byte_class((0x20, 0x20), (0x09, 0x09))


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The name of a phrase from its prefix's and its last word's.  The empty
    phrase is named by its language."""
    return mix(prefix * np.uint64(0x9FB21C651E98DF25) + word, 11)


def _phrases_of(words, languages: np.ndarray, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of all runs of ``size`` words within a piece of text, and names of the
    phrases of 0 to ``size`` words that begin at each word."""
    text = words.text_of()
    piece = np.cumsum(_ENDS[words.data], dtype=np.int32)[words.start] + text
    named = [languages[text]]
    for k in range(size):
        named.append(_longer(named[-1][: len(text) - k], words.hashes[k:]))
    n = max(0, len(text) - size + 1)
    return np.flatnonzero(piece[:n] == piece[size - 1 :][:n]), named


def _stripes(texts: DataFrame, size: int, known) -> DataFrame:
    """(prefix, word, n): how often each word follows each prefix of ``size`` - 1
    words.  ``known`` is a sketch of the frequent phrases of that length."""

    def count(batches):
        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            for first, part in slices(batch.column("text")):
                words = split_words(part, _GAPS, lower=True)
                at, named = _phrases_of(words, languages[first : first + len(part)], size)
                if known is not None:
                    often = sketch.maybe_repeated(named[size - 1], SKETCH_BITS, known.value)
                    at = at[often[at] & often[at + 1]]
                _, one, n = np.unique(named[size][at], return_index=True, return_counts=True)
                columns = named[size - 1][at[one]], words.hashes[at[one] + size - 1]
                yield pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in columns), pa.array(n.astype(np.int64))], names=["prefix", "word", "n"])

    return texts.mapInArrow(count, "prefix bigint, word bigint, n bigint").groupBy("prefix", "word").agg(F.sum("n").alias("n"))


def _spellings(texts: DataFrame, known) -> DataFrame:
    """(word, spelling) for all words in the sketch, each task naming a word once."""

    def find(batches):
        seen = np.empty(0, np.uint64)
        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            for first, part in slices(batch.column("text")):
                words = split_words(part, _GAPS, lower=True)
                _, named = _phrases_of(words, languages[first : first + len(part)], 1)
                hashes, one = np.unique(words.hashes, return_index=True)
                new = ~np.isin(hashes, seen) & sketch.maybe_repeated(named[1][one], SKETCH_BITS, known.value)
                seen = np.union1d(seen, hashes[new])
                texts_of = [words.data[words.start[i] : words.end[i]].tobytes().decode() for i in one[new]]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(texts_of, pa.string())], names=["word", "spelling"])

    return texts.mapInArrow(find, "word bigint, spelling string").groupBy("word").agg(F.min("spelling").alias("spelling"))


def _named(entries: DataFrame) -> DataFrame:
    """``entries`` with the name of each phrase."""

    def name(batch: pa.RecordBatch) -> pa.Array:
        prefix, word = (batch.column(x).to_numpy().view(np.uint64) for x in ("prefix", "word"))
        return pa.array(_longer(prefix, word).view(np.int64))

    return add_column(entries, "phrase", "bigint", name)


def _cuts(phrases: DataFrame) -> DataFrame:
    """``phrases`` with names of the two parts of each cut, the shortest first part first."""

    def cut(batch: pa.RecordBatch) -> pa.Array:
        out = []
        languages = batch.column("language").to_numpy().view(np.uint64)
        for language, words in zip(languages, batch.column("words")):
            words, names = words.values.to_numpy().view(np.uint64), []
            for k in range(1, len(words)):
                sides = []
                for side in (words[:k], words[k:]):
                    name = np.array([language])
                    for word in side:
                        name = _longer(name, word)
                    sides.append(int(name.view(np.int64)[0]))
                names.append({"k": k, "first": sides[0], "rest": sides[1]})
            out.append(names)
        return pa.array(out, pa.list_(pa.struct([("k", pa.int32()), ("first", pa.int64()), ("rest", pa.int64())])))

    return add_column(phrases, "cuts", "array<struct<k:int,first:bigint,rest:bigint>>", cut)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to 4 words that occur ``least`` times in a language, and each
    language's number of words.

    Phrases are named by ``phrase`` and carry ``lang``, ``words`` (hashes), ``text``,
    ``a`` (their count) and ``cuts``.  Documents without ``lang`` are of language
    ``und``; null and empty texts have no words."""
    shared_root(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.filter("text is not null").select("text", F.xxhash64(lang).alias("language"))
    languages = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language")).distinct()
    known, levels = None, []
    for size in range(1, LONGEST + 1):
        stripes = _stripes(texts, size, known)
        if size == 1:
            stripes = stripes.checkpoint()
            totals = stripes.groupBy(F.col("prefix").alias("language")).agg(F.sum("n").alias("n")).join(languages, "language").select("lang", "n")
        often = _named(stripes.filter(F.col("n") >= least)).checkpoint()
        known = docs.sparkSession.sparkContext.broadcast(sketch.marked_cells(often.select("phrase"), SKETCH_BITS))
        if size == 1:
            spellings = _spellings(texts, known).checkpoint()
            before = languages.select(F.col("language").alias("prefix"), "lang", "language", F.expr("CAST(array() AS array<bigint>)").alias("words"), F.lit(None).cast("string").alias("text"))
        else:
            before = levels[-1].select(F.col("phrase").alias("prefix"), "lang", "language", "words", "text")
        longer = often.join(before, "prefix").join(spellings, "word")
        levels.append(longer.select("phrase", "lang", "language", F.concat("words", F.array("word")).alias("words"), F.concat_ws(" ", "text", "spelling").alias("text"), F.col("n").alias("a")).checkpoint())
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionAll(level)
    return _cuts(phrases), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by score: lang, rank, phrase, a,
    l, r, n and score.

    ``a`` counts the phrase.  Of all cuts into two parts, with counts ``l`` and ``r``,
    the one with the least ``floor(2000000 * a / (l + r))`` gives the score, and of
    equals the one with the shortest first part.  ``n`` is the language's number
    of words.  Phrases that mostly occur within a longer one are left out.  Ties in rank
    go to the more frequent phrase, then to the one first in byte order."""
    phrases, totals = frequent_phrases(docs, least)
    phrases = phrases.checkpoint()
    counts = phrases.select("phrase", "a")
    pairs = phrases.filter("size(words) > 1").select("phrase", "a", F.explode("cuts").alias("cut")).select("phrase", "a", "cut.*")
    pairs = pairs.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    score = F.expr("cast((2000000BD * a) div (cast(l as decimal(20, 0)) + r) as bigint)")
    best = pairs.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    inner = F.expr("array(cuts[size(cuts) - 1].first, cuts[0].rest)")
    around = phrases.filter("size(words) > 2").select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(best, "phrase").join(around, "phrase", "left").filter(f"longer is null or 100BD * longer < {SUBSUMED_PERCENT}BD * a")
    kept = kept.select("lang", F.col("text").alias("phrase"), "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language among all documents."""
    return collocations(read_table(spark, base_dir, "documents"))
