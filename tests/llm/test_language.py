import random

from pyspark.sql import functions as F

from shelfcast.llm.language import drop_unknown_languages, fit_languages, identify
from tests.llm.texts import SCHEMA

PARTS = {"aa": ["tho", "ing", "and", "er"], "bb": ["eau", "oui", "éle", "ment"], "cc": ["sch", "ung", "ü", "ein"]}


def texts(spark, n=240):
    """Invented languages with syllables of their own."""
    pick, rows = random.Random(3), []
    for i in range(n):
        lang = "abc"[i % 3] * 2
        words = ["".join(pick.choices(PARTS[lang], k=pick.randint(1, 4))) for _ in range(pick.randint(3, 120))]
        rows.append((i, " ".join(words), lang if i % 7 else None, None, 0))
    return rows


def test_held_out_texts_are_recognised(spark):
    rows = texts(spark)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("has_letter", F.lit("x"))
    model = fit_languages(docs.filter("doc_id < 160"))
    odd = spark.createDataFrame([(1000, None, "aa", "", 0), (1001, "", None, "", 0), (1002, "12 -- 3", "bb", "", 0), (1003, "ж" * 300_000, "", "", 0)], SCHEMA)
    found = {r.doc_id: r for r in identify(docs.unionByName(odd.withColumn("has_letter", F.lit("y"))), model).collect()}
    assert len(found) == 244 and found[5].has_letter == "x"
    assert sum(found[i].language["lang"] == "abc"[i % 3] * 2 for i in range(160, 240)) >= 79
    assert all(0 <= r.language["score"] <= 1 for r in found.values())
    assert [found[i].language["lang"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].language["rejected"] and not any(found[i].language["rejected"] for i in range(160))


def test_only_rejected_documents_go(spark):
    docs = spark.createDataFrame([*texts(spark), (900, "...", "aa", "", 0), (901, None, None, "", 0)], SCHEMA)
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(240))
    assert drop_unknown_languages(docs.limit(0)).count() == 0


def test_short_texts_of_a_known_language_stay(spark):
    docs = spark.createDataFrame(texts(spark), SCHEMA)
    short = spark.createDataFrame([(900, "tho", None, "", 0), (901, "Ing 42", None, "", 0), (902, "eau.", None, "", 0)], SCHEMA)
    found = identify(short, fit_languages(docs)).collect()
    assert not any(r.language["rejected"] for r in found)
