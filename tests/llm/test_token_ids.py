"""Token ids against another BPE library over the same ranks, and round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfcast.llm.token_ids import RANK_FILE, decode_tokens, document_tokens, encode_texts
from tests.llm.texts import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def other():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def some_texts():
    pick = random.Random(3)
    texts = [None, "", " ", "\n", "it's  we'll\t\tgo \n\n now  ", "<|endoftext|>", "naïve café 日本語 テスト 😀👩‍👩‍👧 ё", "x" * 300_000, "-" * 50_000, " " * 5000 + "a",
             "é  x   y　 \u0085 z   \n w", "é  x", "\u0000\u001c \u001f a\r\n b", "ab " * 100_000, "same words", "same words"]
    signs = "ab e.,'\n\t 1é  日😀-=" + "erethan" * 2
    return texts + ["".join(pick.choice(signs) for _ in range(pick.randrange(1, 80))) for _ in range(3000)]


def test_ids_and_places_equal_another_library(spark, other):
    texts = some_texts()
    docs = documents(spark, texts).withColumn("tokens", F.lit("mine"))
    rows = {r.doc_id: r for r in encode_texts(docs, RANKS).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = rows[i].tokens_
        assert found.ids == other.encode_ordinary(text or ""), text[:50]
        assert rows[i].tokens == "mine" and len(found.ids) == len(found.starts) == len(found.ends)
        at = 0
        for token, start, end in zip(found.ids[:2000], found.starts, found.ends):
            data = other.decode_single_token_bytes(token)
            covered = text[start:end].encode()
            assert data in covered and end - start <= len(data), (text[:50], start, end)
            at += len(data)
        assert not text or len(found.ids) > 2000 or at == len(text.encode())


def test_round_trip_and_split_characters(spark):
    texts = some_texts()
    encoded = encode_texts(documents(spark, texts), RANKS, offsets=False).select("doc_id", "tokens.ids")
    back = decode_tokens(encoded.withColumn("decoded", F.lit(1)), "ids", RANKS)
    assert {r.doc_id: r.text for r in back.select("doc_id", F.col("decoded_").cast("string").alias("text")).collect()} == {i: t or "" for i, t in enumerate(texts)}
    single = encoded.filter("doc_id = 6").selectExpr("posexplode(ids) AS (i, id)").selectExpr("i", "array(id) AS ids")
    parts = [bytes(r.decoded) for r in decode_tokens(single, "ids", RANKS).orderBy("i").collect()]
    assert b"".join(parts).decode() == texts[6] and any(b"\x80" <= x[:1] < b"\xc0" for x in parts)
    odd = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.decoded for r in decode_tokens(odd, "ids", RANKS).collect()] == [None, b""]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_tokens(spark.createDataFrame([([60_000],)], "ids array<int>"), "ids", RANKS).collect()


def test_digests_of_a_table(spark, other, tmp_path):
    texts = some_texts()[:300]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = other.encode_ordinary(text or "")
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or ""))
        assert got[i] == (len(ids), *digests)
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_tokens(spark, f"{tmp_path}/none").count() == 0
