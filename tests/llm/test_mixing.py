import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import mix_sources, mixed_corpus, share_words
from tests.llm.texts import SCHEMA, prose


def corpus(spark):
    rows = [(0, None, "en", "a", None), (1, "", "en", "b", 0), (2, "x y", None, "empty", 3)]
    rows += [(10 + i, " ".join(prose(i, 1 + i % 90)), "en", "a" if i % 3 else None if i % 5 else "Z", 0) for i in range(600)]
    rows += [(5000 + i, "one two three", "en", "b", 0) for i in range(4)] + [(7000, "same row", "en", "c", 0)] * 3
    return spark.createDataFrame(rows, SCHEMA), rows


def test_each_source_meets_its_target(spark):
    docs, rows = corpus(spark)
    got = mix_sources(docs.withColumn("target", F.lit("mine"))).collect()
    assert len(got) == len(rows)
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
        assert 0 <= r.taken <= 3 * r["size"]
    sizes = {s: sum(len(re.findall(r"\S+", t or "")) for _, t, _, x, _ in rows if x == s) for s in by}
    order = sorted(by, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, share_words([sizes[s] for s in order], [5, 2, 1, 5, 2, 1])))
    for s, own in by.items():
        assert {(r.source_size, r.target) for r in own} == {(sizes[s], targets[s])}
        assert sum(r.taken for r in own) == round(targets[s])
        assert sum(0 < r.taken % r["size"] for r in own if r["size"]) <= 1
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.row_key, r.taken) for r in again) == sorted((r.row_key, r.taken) for r in got)


def test_excess_is_shared_again():
    assert share_words([100, 10, 100], [5, 2, 1]) == pytest.approx([150.0, 30.0, 30.0])
    assert share_words([0, 5], [5, 2]) == [0.0, 5.0]
    assert share_words([], []) == []


def test_corpus_holds_the_documents_taken(spark):
    docs, _ = corpus(spark)
    chosen = mixed_corpus(docs.withColumn("row_key", F.lit(1)))
    want = mix_sources(docs).agg(F.sum("taken")).first()[0]
    assert chosen.agg(F.sum("taken_words")).first()[0] == want
    assert chosen.columns == [*docs.columns, "row_key", "taken_words"]
    assert mixed_corpus(docs.limit(0)).count() == 0
