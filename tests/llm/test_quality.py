import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm import quality
from tests.llm.texts import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t", "one", "a b c", "a b c a b c", "a a a a a", "a a a a", " ".join(prose(1, 300, 6)), " ".join(prose(2, 200)),
    "same line\nsame line\n\n\n \nother\nsame line", "### $$$ | é < > & %\x0b*", "x" * 200_000, " ".join(prose(3, 30_000, 40)), "ab c d ab c d",
    "\n".join(["one line of text that repeats"] * 60), " ".join(prose(4, 60)) + " $$$***" * 60,
]


def by_hand(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    hit = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_measures_and_verdicts(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = by_hand(TEXTS[r.doc_id])
        assert tuple(r)[1:6] == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert {r.doc_id for r in rows if r.kept} == {9}


def test_order_of_rules_changes_no_verdict(spark):
    docs = documents(spark, TEXTS).withColumn("n_words", F.lit(1))
    order = quality.order_rules(docs)
    assert sorted(order) == sorted(quality.RULES)
    both = docs.select(quality.passes(F.col("text"), order).alias("a"), quality.passes(F.col("text"), order[::-1]).alias("b"))
    assert both.filter("not (a <=> b)").count() == 0
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [9]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_more_than_a_symbol_in_ten_words_is_rejected(spark):
    words = prose(2, 200)
    texts = [" ".join(words[:n] + ["|"] * k + words[n:]) for n, k in ((200, 0), (100, 22), (100, 23))]
    texts.append(" ".join(w + " |" * (i % 2) for i, w in enumerate(words)))
    assert sorted(r.doc_id for r in quality.keep_good(documents(spark, texts)).collect()) == [0, 1]
