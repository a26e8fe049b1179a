import random
import re
from collections import Counter, defaultdict

from shelfcast.llm.collocations import collocations
from tests.llm.texts import SCHEMA


def by_hand(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not any(100 * f[q] >= 80 * a for q in inside):
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def some_docs():
    pick = random.Random(8)
    words = ["new", "York", "state", "of", "the", "Art", "été", "日本", "a-b", "x|y", " ", "of"] + [f"w{i}" for i in range(4)]
    ends = [" ", " ", " ", " ", " ", "\t ", ". ", ",", "\n", "!"]
    docs = [("".join(x for _ in range(pick.randrange(0, 400)) for x in (pick.choice(words), pick.choice(ends))), pick.choice(["en", "en", "fr", None])) for _ in range(150)]
    docs += [("in the long run we all go " * 3 + "In The Long run", "en")] * 9
    return docs + [("a " * 3000, "fr"), (None, "en"), ("", None), (" .,\n", "de"), ("b" * 100_000, "en")]


def test_phrases_equal_plain_counts(spark):
    docs = some_docs()
    rows = [(i, text, lang, "a", 0) for i, (text, lang) in enumerate(docs)]
    table = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"source": "language", "n_chars": "phrase"}).repartition(5)
    for least, top in ((30, 2000), (9, 25)):
        got = {tuple(r) for r in collocations(table, least, top).collect()}
        assert got == by_hand(docs, least, top)
        assert len(got) > 20
    assert collocations(table.limit(0)).count() == 0
