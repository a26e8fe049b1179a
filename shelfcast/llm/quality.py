"""Quality rules for documents, cheapest rejection first, in Spark SQL only.

The measures of a text are plain expressions.  Rules form one short-circuit
cascade: a document that fails a rule is not tried on the next ones.  Each
rule's cost and rejection rate are estimated on a sample, and rules that
reject most per unit of cost come first.  The order changes only the cost.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

#: Documents on which rules are timed.
SAMPLE_ROWS = 2000

_WORD = r"[^\x20\x09-\x0D]+"


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long")


def n_symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")


def n_lines(text: Column) -> Column:
    return F.size(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(_WORD))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier one."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(_WORD))
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(text: Column) -> Column:
    """Words inside 3-word windows that occur more than once in the text."""

    def starts(hashes: Column) -> Column:
        """Where repeated windows begin, in order."""
        placed = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(x: Column) -> Column:
            def same(y: Column, k: Column) -> Column:
                return F.get(x, k - 1)["h"].eqNullSafe(y["h"]) | F.get(x, k + 1)["h"].eqNullSafe(y["h"])

            return F.array_sort(F.transform(F.filter(x, same), lambda y: y["i"]))

        return _bind(placed, repeated)

    def covered(places: Column) -> Column:
        begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            places, begin,
            lambda s, x: F.struct((x + 3).alias("end"), (s["n"] + x + 3 - F.greatest(s["end"], x)).alias("n")), lambda s: s["n"],
        )

    def count(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        some = _bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(starts(h))).otherwise(0))
        return F.when(F.size(words) > 3, some).otherwise(0)

    return _bind(_words(text), count).cast("long")


#: Rules by name; true means that the text fails.
RULES = {
    "too_short": lambda text: n_words(text) < 50,
    "too_many_symbols": lambda text: 10 * n_symbols(text) > n_words(text),
    "odd_word_length": lambda text: ~(word_chars(text) / F.greatest(n_words(text), F.lit(1))).between(2, 15),
    "repeated_lines": lambda text: 10 * n_dup_lines(text) > 6 * n_lines(text),
    "repeated_words": lambda text: 100 * n_repeat_words(text) > 50 * n_words(text),
}


def order_rules(docs: DataFrame, rules=None, rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on about ``rows`` random documents.

    The time that a pass over the sample takes anyway counts for no rule."""
    rules = rules or RULES
    share = min(1.0, rows / max(docs.count(), 1))
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")).sample(share, seed=1).repartition(8).cache()
    total = max(sample.count(), 1)

    def timed(rule: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.filter(rule).count(), time.perf_counter() - began

    idle, gain = timed(F.col("text").isNull())[1], {}
    for name, rule in rules.items():
        rejected, seconds = timed(rule(F.col("text")))
        gain[name] = rejected / total / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def passes(text: Column, order: list[str], rules=None) -> Column:
    """Whether a text fails none of the rules, tried in the given order.  A
    null text counts as empty."""
    rules = rules or RULES
    text, verdict = F.coalesce(text, F.lit("")), F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name](text), False).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return docs.filter(passes(F.col("text"), order_rules(docs)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures, and whether it passes the rules."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    measures = {f.__name__: f(text) for f in (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rest = [x for x in order_rules(docs) if x not in ("too_short", "repeated_words")]
    measured = docs.select("doc_id", "text", *(x.alias(name) for name, x in measures.items())).withColumn("base_failed", failed)
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(F.col("text"), rest))).drop("text")
