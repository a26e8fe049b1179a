import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm.repeated_text import remove_repeated_text
from tests.llm.texts import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(texts, size=35):
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if count[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


PASSAGE = prose(1, 60)
TEXTS = [
    None, "", " \t\n", "one", " ".join(PASSAGE), " ".join(prose(2, 100) + PASSAGE), " ".join(PASSAGE[:34] + prose(3, 50)),
    "\n".join(prose(4, 20) + PASSAGE[10:45] + prose(5, 20)) + "\n", " ".join(["same"] * 80), " ".join(["only"] * 35),
    " ".join(prose(6, 36)), "  ".join(prose(6, 36)), " ".join(prose(6, 36)), "é ü " * 40, " ".join(prose(7, 50_000) + PASSAGE),
    " ".join(prose(8, 40) + prose(9, 3) + prose(8, 40)), "x" * 300_000,
]


def test_equal_to_counting_all_windows(spark):
    docs = documents(spark, TEXTS).withColumns({"places": F.lit(1), "text_key": F.lit("k"), "h1": F.lit(2)})
    rows = remove_repeated_text(docs).collect()
    assert len(rows) == len(TEXTS)
    want = by_hand(TEXTS)
    for r in rows:
        assert tuple(r.deduplicated) == want[r.doc_id], r.doc_id
        assert (r.places, r.text_key) == (1, "k")


def test_a_full_sketch_changes_nothing(spark):
    rows = remove_repeated_text(documents(spark, TEXTS), sketch_bits=6).collect()
    want = by_hand(TEXTS)
    assert all(tuple(r.deduplicated) == want[r.doc_id] for r in rows)


def test_no_documents(spark):
    assert remove_repeated_text(documents(spark, TEXTS).limit(0)).count() == 0
