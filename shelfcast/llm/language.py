"""Language identification by nearest centroid.

A text becomes a vector of byte trigrams: letters lower-cased, everything else
in ASCII taken as a space, counts on a logarithmic scale, weighted by inverse
document frequency and normalised.  The labelled texts of each language are
clustered into a few centroids, and a text gets the language of the centroid
with the highest cosine.  Texts much farther from it than the language's own
are rejected; since few trigrams cannot come near any centroid, short texts are
held to a lower cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import sketch
from shelfcast.llm.columns import add_column, free_name
from shelfcast.llm.words import slices
from shelfcast.sources.tables import read_table

#: Length of a vector; trigrams are hashed into it.
WIDTH = 4096
#: About how many labelled texts per language are clustered, chosen by a hash, and
#: centroids made of them.  Document frequencies are counted over all labelled texts.
SAMPLE, CENTROIDS = 1000, 4
#: A text is rejected below this part of the lowest cosine, for its number of
#: trigrams, that the language's own sample has.
MARGIN = 0.5
#: Distinct trigrams from which on a text's cosine no longer depends on their number.
ENOUGH = 256
UNKNOWN = "und"

_TEXTS = 500
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of hashed trigram counts, one row per text, in order."""
    for _, part in slices(texts):
        for at in range(0, len(part), _TEXTS):
            some = part.slice(at, _TEXTS)
            ends = np.frombuffer(some.buffers()[1], np.int64)[some.offset : some.offset + len(some) + 1]
            edges, out = ends - ends[0], np.zeros((len(some), WIDTH), np.float32)
            if edges[-1] > 2:
                data = _FOLD[np.frombuffer(some.buffers()[2], np.uint8)[ends[0] : ends[-1]]].astype(np.uint32)
                code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
                text = np.repeat(np.arange(len(some)), np.diff(edges))
                kept = (text[2:] == text[:-2]) & ((data[1:-1] != 32) | (data[:-2] != 32) & (data[2:] != 32))
                cell = (code[kept] * np.uint32(2654435761)) >> np.uint32(20)
                out += np.bincount(text[2:][kept] * WIDTH + cell, minlength=out.size).reshape(out.shape)
            yield out


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _packed(row: np.ndarray) -> bytes:
    """The cells of a vector that are not 0, and their values."""
    cells = np.flatnonzero(row)
    return cells.astype(np.int32).tobytes() + row[cells].astype(np.float32).tobytes()


def _unpacked(packed: list[bytes]) -> np.ndarray:
    rows = np.zeros((len(packed), WIDTH), np.float32)
    for row, value in zip(rows, packed):
        half = len(value) // 2
        row[np.frombuffer(value[:half], np.int32)] = np.frombuffer(value[half:], np.float32)
    return rows


def _reach(counts: np.ndarray) -> np.ndarray:
    """How the cosine of texts grows with their distinct trigrams, up to ``ENOUGH``."""
    return np.sqrt(np.clip((counts > 0).sum(axis=1), 1, ENOUGH))


def _cluster(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids and each row's best cosine."""
    centroids = rows.mean(axis=0, keepdims=True)
    while len(centroids) < min(CENTROIDS, len(rows)):
        centroids = np.vstack([centroids, rows[[np.argmin((rows @ centroids.T).max(axis=1))]]])
    for _ in range(10):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = np.array([rows[own == k].mean(axis=0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids, (rows @ centroids.T).max(axis=1)


def _padded(text: str = "text") -> F.Column:
    return F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")), F.lit(" "))


def has_letter(text: str = "text") -> F.Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame) -> Model:
    """Learn from doc_id, text and lang.  Rows without a lang or without a
    letter are left out; equal rows are clustered once.  Without any row left, every
    text is unknown."""
    rows = labelled.filter(F.col("lang").isNotNull() & has_letter()).select("doc_id", "lang", _padded().alias("text"))

    def count(batches):
        total = np.zeros(WIDTH + sketch.PIECES, np.int64)
        for batch in batches:
            for counts in trigram_counts(batch.column("text")):
                total[:WIDTH] += (counts > 0).sum(axis=0)
                total[WIDTH] += len(counts)
        return total

    seen = sketch.summed(rows.select("text"), count, WIDTH + sketch.PIECES)
    weights = np.log((1 + seen[WIDTH]) / (1 + seen[:WIDTH])).astype(np.float32) + np.float32(0.1)

    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(1 << 40)
    chosen = rows.withColumn("share", share).join(F.broadcast(counts), "lang").filter(F.col("share") * F.col("n") < SAMPLE)

    def encode(batches):
        for batch in batches:
            parts = [(_vectors(x, weights), _reach(x)) for x in trigram_counts(batch.column("text"))]
            vectors = [_packed(row) for rows, _ in parts for row in rows]
            reach = np.concatenate([reach for _, reach in parts] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("share"), pa.array(vectors, pa.binary()), pa.array(reach)], names=["lang", "share", "vector", "reach"])

    encoded = chosen.select("lang", "share", "text").mapInArrow(encode, "lang string, share double, vector binary, reach double")
    sample = encoded.dropDuplicates(["lang", "share"])

    def learn(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by("share")
        centroids, cosines = _cluster(_unpacked(part["vector"].to_pylist()))
        lowest = float((cosines / part["reach"].to_numpy()).min())
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(centroids)), "centroid": pa.array([x.astype(np.float32).tobytes() for x in centroids]),
            "floor": pa.array([MARGIN * lowest] * len(centroids)),
        })

    found = sample.groupBy("lang").applyInArrow(learn, "lang string, centroid binary, floor double").collect()
    found.sort(key=lambda r: (r.lang, bytes(r.centroid)))
    centroids = np.array([np.frombuffer(r.centroid, np.float32) for r in found]).reshape(-1, WIDTH)
    return Model(weights, [r.lang for r in found], centroids, np.array([r.floor for r in found]))


def identify(docs: DataFrame, model: Model, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of lang, score and rejected.

    ``score`` is the cosine, from 0 to 1.  A text that is null or has no letter
    is ``und``, with score 0, and rejected.  Whole texts are used, of any
    length; equal texts get equal answers, and of equally near languages the
    first by name wins.  An older column called ``into`` is replaced.
    """
    text, letter = free_name(docs, "padded_text"), free_name(docs, "has_letter")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batch: pa.RecordBatch) -> pa.Array:
        model, out = shared.value, []
        known = batch.column(letter).to_pylist()
        for counts in trigram_counts(batch.column(text)):
            for cosines, reach in zip(_vectors(counts, model.weights) @ model.centroids.T, _reach(counts)):
                if not len(cosines) or not known[len(out)]:
                    out.append({"lang": UNKNOWN, "score": 0.0, "rejected": True})
                else:
                    best = int(np.argmax(cosines))
                    score = float(min(max(cosines[best], 0.0), 1.0))
                    out.append({"lang": model.languages[best], "score": score, "rejected": bool(score < reach * model.floors[best])})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    rows = docs.drop(into).withColumns({text: _padded(), letter: has_letter()})
    return add_column(rows, into, "struct<lang:string,score:double,rejected:boolean>", judge, (text, letter))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The documents in a language that ``docs`` itself labels, with their own
    columns; rejected ones go."""
    name = free_name(docs, "language")
    return identify(docs, fit_languages(docs), name).filter(~F.col(name)["rejected"]).select(*docs.columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language.  A quarter of the documents, chosen by
    a checksum of the id, is held out from learning."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.filter("not held_out"))
    found = identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected"))
