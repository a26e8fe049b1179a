"""Byte-level BPE: texts to token ids and back.

The vocabulary is a file of ranks: each line holds a token's bytes in base 64
and its rank, which is also its id.  The ``tokenizers`` library works on characters,
so each byte is mapped to a printable character of its own, and every pair of
tokens that makes up another token becomes a merge with that token's rank.

Texts are handled as Arrow batches.  No token joins a character to white space
that follows it, so a text can be cut there; each distinct piece
of a slice is encoded once and its ids are copied to wherever it occurs.
Decoding looks up the bytes of each id.  A character whose bytes are spread
over several tokens comes back whole, since bytes are joined before they are read
as text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfcast.llm.columns import add_column, free_name, hex_of_list
from shelfcast.llm.words import BLANKS, slices
from shelfcast.sources.tables import read_table

#: The rank file used unless another one is given, in the folder TOKENIZER_DIR.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces encoded, and runs copied, at a time; they bound the memory of one step.
_PIECES = 1 << 14
_STEP = 1 << 18

#: White space outside ASCII, in UTF-8.
_WIDE_BLANKS = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path} does not number its tokens from 0 without gaps")
    return [token for _, token in pairs]


def byte_characters() -> list[str]:
    """A printable character for each byte: its own where Latin-1 has one,
    else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer that splits a text into contractions, letters, digits and other
    signs, each with a space before them, and white space.  Within each part it
    joins the leftmost neighbours whose union has the lowest rank, until none is
    a token."""
    letters, ids = byte_characters(), {token: i for i, token in enumerate(tokens)}
    names = ["".join(letters[b] for b in token) for token in tokens]
    merges = []
    for token in tokens:
        halves = [(ids.get(token[:i]), ids.get(token[i:])) for i in range(1, len(token))]
        merges += [(names[a], names[b]) for a, b in sorted(x for x in halves if None not in x)]
    tokenizer = Tokenizer(models.BPE(vocab={name: i for i, name in enumerate(names)}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


@lru_cache(maxsize=2)
def _loaded(description: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return Tokenizer.from_str(description)


def _cuts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, and at each ASCII blank after a
    character that is no white space."""
    blank = BLANKS[data]
    at = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    doubtful = at[data[at - 1] >= 0x80]
    wide = np.zeros(len(doubtful), bool)
    for code in _WIDE_BLANKS:
        same = doubtful >= len(code)
        for i, byte in enumerate(code):
            same &= data[np.maximum(doubtful - len(code) + i, 0)] == byte
        wide |= same
    return np.union1d(np.setdiff1d(at, doubtful[wide], assume_unique=True), edges[edges < len(data)])


def _copied(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``values[first : first + size]``, one after the other."""
    out = [values[:0]]
    for at in range(0, len(first), _STEP):
        starts, sizes = first[at : at + _STEP], size[at : at + _STEP]
        ends = np.cumsum(sizes)
        out.append(values[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)])
    return np.concatenate(out)


def _piece_ids(pieces: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several pieces, and how many each has."""
    found = [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    return np.concatenate([np.array(x, np.int32) for x in found]), np.array([len(x) for x in found])


def _encode(texts: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a slice of texts, how many each text has, and the slice's bytes with
    the texts' edges."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[ends[0] : ends[-1]] if buffer else np.empty(0, np.uint8)
    edges = ends - ends[0]
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64), data, edges
    cuts = _cuts(data, edges)
    offsets = np.append(cuts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    known, which = pieces.dictionary.cast(pa.large_string()), pieces.indices.to_numpy()
    found, size = map(np.concatenate, zip(*(_piece_ids(known[i : i + _PIECES].to_pylist(), tokenizer) for i in range(0, len(known), _PIECES))))
    ids = _copied(found, (np.cumsum(size) - size)[which], size[which])
    before = np.append(0, np.cumsum(size[which]))[np.searchsorted(cuts, edges)]
    return ids, np.diff(before), data, edges


def _places(ids: np.ndarray, counts: np.ndarray, widths: np.ndarray, data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """First character and end of each token in its text.  A token that holds
    only some bytes of a character counts as covering it."""
    ends = np.cumsum(widths[ids])
    starts = ends - widths[ids]
    leads = (data & 0xC0) != 0x80
    before = np.append(0, np.cumsum(leads))
    text = np.repeat(before[edges[:-1]], counts)
    return [(before[starts] - ~leads[starts] - text).astype(np.int32), (before[ends] - text).astype(np.int32)]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _encoder(rank_file: str, spark: SparkSession, offsets: bool):
    """A function from a batch to the tokens of its texts."""
    tokens = read_ranks(rank_file)
    model = spark.sparkContext.broadcast((build_tokenizer(tokens).to_str(), np.array([len(x) for x in tokens])))
    names = ["ids", "starts", "ends"] if offsets else ["ids"]

    def compute(batch: pa.RecordBatch) -> pa.Array:
        description, widths = model.value
        out = [pa.array([], pa.struct([(x, pa.list_(pa.int32())) for x in names]))]
        for _, part in slices(batch.column("text")):
            ids, counts, data, edges = _encode(part, _loaded(description))
            columns = [ids, *(_places(ids, counts, widths, data, edges) if offsets else [])]
            out.append(pa.StructArray.from_arrays([_lists(x, counts) for x in columns], names=names))
        return pa.concat_arrays(out)

    return compute


def _decoder(rank_file: str, spark: SparkSession):
    """A function from lists of ids to the bytes that they stand for."""
    tokens = read_ranks(rank_file)
    table = spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.array([len(x) for x in tokens])))

    def some(lists: pa.Array) -> pa.Array:
        data, widths = table.value
        flat, counts = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy()
        if len(flat) and not 0 <= flat.min() <= flat.max() < len(widths):
            raise ValueError("a token id is not in the vocabulary")
        out = _copied(data, (np.cumsum(widths) - widths)[flat], widths[flat])
        ends = np.append(0, np.cumsum(widths[flat]))[np.append(0, np.cumsum(counts))]
        present = pa.array(~lists.is_null().to_numpy(zero_copy_only=False)).buffers()[1]
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [present, pa.py_buffer(ends), pa.py_buffer(out)]).cast(pa.binary())

    def decode(lists: pa.Array) -> pa.Array:
        at, out = 0, [pa.array([], pa.binary())]
        before = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        while at < len(lists):
            to = max(at + 1, int(np.searchsorted(before, before[at] + _STEP, "right")) - 1)
            out.append(some(lists.slice(at, to - at)))
            at = to
        return pa.concat_arrays(out)

    return decode


def encode_texts(docs: DataFrame, rank_file: str, offsets: bool = True) -> DataFrame:
    """``docs`` with a last column ``tokens``: a struct of ``ids`` and, with
    ``offsets``, the ``starts`` and ``ends`` of the tokens in characters.

    A null or empty text has no tokens.  If ``docs`` has a column ``tokens``, the new
    one's name is lengthened by underscores.  The vocabulary, about a
    megabyte, is read here and sent to the executors."""
    names = ["ids", "starts", "ends"] if offsets else ["ids"]
    kind = "struct<" + ",".join(f"{x}:array<int>" for x in names) + ">"
    return add_column(docs, free_name(docs, "tokens"), kind, _encoder(rank_file, docs.sparkSession, offsets))


def decode_tokens(rows: DataFrame, ids: str, rank_file: str) -> DataFrame:
    """``rows`` with a last column ``decoded``: the bytes that the tokens in the
    array column ``ids`` stand for.  A null array gives null.

    ``cast('string')`` turns the bytes of whole texts into text.  Ids that were cut
    from a longer sequence may begin or end within a character; their bytes can be
    joined to those of their neighbours first.  An id that the vocabulary lacks
    fails the job.  An existing column ``decoded`` stays: the new name is lengthened."""
    held, decode = free_name(rows, "held_ids"), _decoder(rank_file, rows.sparkSession)
    return add_column(rows.withColumn(held, F.col(ids)), free_name(rows, "decoded"), "binary", lambda x: decode(x.column(held)), (held,))


def document_tokens(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's token count, with hashes of its ids and of what they decode to.
    Batches are encoded and decoded in one step, so the ids leave Python once."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encode, decode = _encoder(rank_file, spark, False), _decoder(rank_file, spark)

    def both(batch: pa.RecordBatch) -> pa.Array:
        ids = encode(batch).field("ids")
        return pa.StructArray.from_arrays([ids, decode(ids)], names=["ids", "decoded"])

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return add_column(docs, "found", "struct<ids:array<int>,decoded:binary>", both, ("text",)).select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        hex_of_list(F.col("found.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
