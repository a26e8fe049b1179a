import re

from pyspark.sql import functions as F

from shelfcast.llm.licenses import TEMPLATES, license_notices, word_pairs
from tests.llm.texts import documents, prose

MIT = TEMPLATES["MIT"][2]
TEXTS = [
    None, "", "\n\n", "some text\nReleased under the MIT License.\nmore", "released UNDER the mit license", "Released under a License.",
    "intro\n\n" + re.sub(r"(.{60}\S*) ", r"\1\n", MIT) + "\n\nend", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
    " ".join(prose(1, 50_000)), "x" * 200_000, "\n".join(["Licensed under CC BY 4.0."] * 3), MIT + " " + " ".join(prose(2, 100)),
]




def by_hand(text):
    """Scores every window of a text against every template."""
    words = re.findall("[a-z0-9]+", (text or "").lower())
    pairs, found = [f"{a} {b}" for a, b in zip(words, words[1:])], []
    for name, own in ((name, set(word_pairs(t))) for name, ts in TEMPLATES.items() for t in ts):
        for i in (i for i, x in enumerate(pairs) if x in own):
            shared, foreign = set(), 0
            for j in range(i, len(pairs)):
                foreign += pairs[j] not in own
                shared |= {pairs[j]} & own
                if 2 * foreign > len(own):
                    break
                score = 2 * len(shared) / (len(shared) + foreign + len(own))
                if score >= 0.8 and pairs[j] in own:
                    found.append((score, len(own), name, i, j))
    chosen = []
    for x in sorted(found, key=lambda x: (*x[:3], x[4] - x[3]), reverse=True):
        if all(x[4] < y[3] or y[4] < x[3] for y in chosen):
            chosen.append(x)
    return [(x[0], x[2]) for x in sorted(chosen, key=lambda x: x[3])]


def found(spark, texts):
    rows = documents(spark, texts).select("doc_id", license_notices(F.col("text")).alias("found")).collect()
    return [[tuple(x) for x in r.found] for r in sorted(rows)]


def test_notices_equal_comparing_every_window(spark):
    answers = found(spark, TEXTS)
    for i, (text, answer) in enumerate(zip(TEXTS, answers)):
        assert answer == by_hand(text), i
    assert {i for i, x in enumerate(answers) if x} == {3, 4, 6, 7, 10, 11}


def test_notices_beside_other_words(spark):
    grant = TEMPLATES["GPL-3.0"][-1]
    commented = "\n".join("# " + x for x in re.sub(r"(.{60}\S*) ", r"\1\n#\n", grant).split("\n"))
    noise = " ".join(prose(3, 500))
    texts = ["Licensed under the MIT License. See LICENSE in the project root.", f"{noise} {grant} {noise}", f"#\n# {noise}\n#\n{commented}\n#\n# {noise}"]
    assert [[name for _, name in x] for x in found(spark, texts)] == [["MIT"], ["GPL-3.0"], ["GPL-3.0"]]


def test_relatives_are_told_apart(spark):
    texts = [(name, text) for name, ts in TEMPLATES.items() for text in ts]
    for (name, _), answer in zip(texts, found(spark, [f"Notice: {text} Thanks" for _, text in texts])):
        assert answer == [(1.0, name)]
