import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import decontaminate
from tests.llm.texts import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_hand(text, items):
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for item_id, item in items:
        own = WORD.findall(lowered(item))
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


ITEMS = [
    (1, " ".join(prose(1, 40))), (2, " ".join(prose(1, 40))), (10, "Short Ünique item"), (3, None), (4, " .. "),
    (None, " ".join(prose(2, 13))), (5, " ".join(prose(3, 13))),
]
TEXTS = [
    None, "", " \n", "short, ünique ITEM", "short ünique", " ".join(prose(9, 500)),
    " ".join(prose(9, 200) + prose(1, 40)[5:25] + prose(8, 50)), "--".join(prose(2, 13)).upper(),
    " ".join(prose(1, 12)), " ".join(prose(1, 13)), " ".join(prose(1, 13)), " ".join(prose(7, 90_000) + prose(3, 13)),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_hits_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents(spark, TEXTS).withColumn("earlier", F.lit(1))
    rows = decontaminate.find_benchmark_text(docs, items).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        got = r.benchmark_text
        assert (got["n_words"], sum(s["past"] - s["first"] for s in got["spans"]), got["items"]) == by_hand(r.text, ITEMS), r.doc_id


def test_removal_keeps_clean_documents_and_columns(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents(spark, TEXTS).withColumn("benchmark_text", F.lit("mine"))
    left = decontaminate.remove_contaminated(docs, items)
    assert left.schema.names == docs.schema.names
    clean = {i for i, t in enumerate(TEXTS) if not 0 < by_hand(t, ITEMS)[0] <= 20 * by_hand(t, ITEMS)[1]}
    assert {r.doc_id for r in left.collect()} == clean
    assert decontaminate.remove_contaminated(docs, items.limit(0)).count() == len(TEXTS)
    assert decontaminate.remove_contaminated(docs.limit(0), items).count() == 0


def test_job_columns(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in decontaminate.benchmark_contamination(spark, str(tmp_path)).collect():
        n, hit, found = by_hand(TEXTS[r.doc_id], ITEMS)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, n, hit, len(found), digest, hit > 0 and 20 * hit >= n)
