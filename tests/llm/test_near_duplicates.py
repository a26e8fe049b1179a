import random
import re

import pytest

from shelfcast.llm import near_duplicates
from shelfcast.llm.components import components
from tests.llm.texts import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def changed(words, n, seed):
    words, pick = list(words), random.Random(seed)
    for i in pick.sample(range(len(words)), n):
        words[i] = f"x{pick.randrange(10**6)}"
    return " ".join(words)


def some_texts():
    base, long = prose(1, 200), prose(2, 20_000)
    texts = [None, "", "  ", "one", "One", "one two", "a b c d", "a b c d", "A b c d e", " ".join(base), " ".join(base).upper()]
    texts += [changed(base, n % 14, n) for n in range(120)]
    texts += [" ".join(prose(10 + i, 60) + base[:60]) for i in range(40)]
    texts += [" ".join(prose(60 + i, 4) + base[:60]) for i in range(40)]
    texts += [" ".join(base[i : i + 150]) for i in range(0, 50, 3)]
    return [*texts, " ".join(long), changed(long, 300, 1), changed(long, 3000, 1), *(" ".join(prose(500 + i, 90)) for i in range(30))]


@pytest.mark.parametrize("block_sets", [256, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    texts = some_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert got == by_hand(texts)


def test_one_of_each_group_stays(spark):
    texts = some_texts()
    docs = documents(spark, texts).withColumnRenamed("source", "row_key")
    left = near_duplicates.drop_near_duplicates(docs.unionAll(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, (_, g) in by_hand(texts).items() if i == g)
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (300, 301), (7, 7), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(200)}, 300: 300, 301: 300}
