"""Finding and masking credentials in text, with Spark SQL functions only.

Three patterns find assignments such as ``token = "..."``, access keys and
long hexadecimal strings.  Other long strings are candidates for an entropy
test: the Shannon entropy of a sliding window of 20 characters, updated by the
counts of the character that enters and the one that leaves.  A candidate is
reported if some window exceeds the bound for its character class, unless an
allow-list pattern fits it.  Where a pattern covers part of a candidate, the rest
is tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import free_name
from shelfcast.sources.tables import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
#: Bits per character that a window must reach, by character class.
HEX_ENTROPY, MIXED_ENTROPY = 3.0, 3.6
#: Strings that look random and are none: words joined by hyphens or slashes,
#: UUIDs, and digests of the empty string.
ALLOWED = (
    r"^[A-Za-z_/=+-]*[0-9]{0,4}$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(d41d8cd98f00b204e9800998ecf8427e|da39a3ee5e6b4b0d3255bfef95601890afd80709)$",
)
MASK = "[SECRET]"

#: A thousand characters and what follows up to a place that no finding spans: a
#: sign that none contains, or a space that is not beside a colon, an equals sign or
#: another space.
_PART = r"""(?s).{0,1000}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?![:=\x20])|\z)"""

_KINDS = ("assign", "access", "hex", "entropy")
_NO_SPANS = "CAST(array() AS array<struct<start:int,kind:int,end:int,part:string>>)"


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of start, kind, end and the
    text of ``group``; offsets are in characters, the end exclusive."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    empty = F.expr(_NO_SPANS)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["all"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(found, lambda x: x["all"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _peak_entropy(candidate: Column) -> Column:
    """The highest entropy of any window of 20 characters."""

    def count(window: Column, x: Column) -> Column:
        return F.size(F.filter(window, lambda y: y == x)).cast("double")

    def step(n: Column) -> Column:
        """What the n+1st occurrence adds to the sum of count * log2(count)."""
        return F.when(n == 0, 0.0).otherwise((n + 1) * F.log2(n + 1) - n * F.log2(n))

    def peak(letters: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            held = F.slice(letters, F.greatest(i - WINDOW + 2, F.lit(1)), F.least(i, F.lit(WINDOW - 1)))
            leaving = F.when(i >= WINDOW, step(count(held, F.get(letters, i - WINDOW)))).otherwise(0.0)
            total = state["sum"] - leaving + step(count(held, F.get(letters, i)))
            here = F.when(i >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
            return F.struct(total.alias("sum"), F.greatest(state["peak"], here).alias("peak"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), start, slide, lambda s: s["peak"])

    return _bind(F.split(candidate, ""), peak)


def _suspicious(candidate: Column, allowed: tuple[str, ...]) -> Column:
    fine = F.lit(False)
    for pattern in allowed:
        fine = fine | candidate.rlike(pattern)
    bound = F.when(candidate.rlike("^[0-9a-fA-F]+$"), HEX_ENTROPY).otherwise(MIXED_ENTROPY)
    return F.when(fine | ~candidate.rlike("[0-9]") | ~candidate.rlike("[A-Za-z]"), False).otherwise(_peak_entropy(candidate) >= bound)


def _spans_of_part(text: Column, allowed: tuple[str, ...]) -> Column:
    assignments = F.filter(_matches(text, ASSIGNMENT, 0, 2), lambda x: F.length(x["part"]) >= 6)
    base = F.concat(assignments, _matches(text, ACCESS_KEY, 1), _matches(text, HEX_STRING, 2))

    def with_entropy(known: Column) -> Column:
        def uncovered(x: Column) -> Column:
            """The parts of a candidate between known findings that are long enough to test."""
            over = F.filter(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
            edges = F.array_sort(F.transform(over, lambda y: F.struct(y["start"].alias("start"), y["end"].alias("end"))))
            edges = F.concat(edges, F.array(F.struct(x["end"].alias("start"), x["end"].alias("end"))))

            def add(state: Column, y: Column) -> Column:
                part = F.substring(x["part"], state["at"] - x["start"] + 1, y["start"] - state["at"])
                span = F.struct(state["at"].alias("start"), F.lit(3).alias("kind"), y["start"].alias("end"), part.alias("part"))
                spans = F.when(y["start"] - state["at"] >= WINDOW, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
                return F.struct(F.greatest(state["at"], y["end"]).alias("at"), spans.alias("spans"))

            return F.aggregate(edges, F.struct(x["start"].alias("at"), F.expr(_NO_SPANS).alias("spans")), add, lambda s: s["spans"])

        parts = F.flatten(F.transform(_matches(text, CANDIDATE, 3), uncovered))
        more = F.filter(parts, lambda x: _suspicious(x["part"], allowed))
        return F.array_sort(F.transform(F.concat(known, more), lambda x: F.struct(x["start"], x["kind"], x["end"])))

    return _bind(base, with_entropy)


def _parts(text: Column, allowed: tuple[str, ...]) -> Column:
    """The text in parts as structs of ``text`` and ``spans``, so that the work grows with
    the text's length and not with the square of its findings."""
    return F.transform(F.regexp_extract_all(text, F.lit(_PART), F.lit(0)), lambda x: F.struct(x.alias("text"), _spans_of_part(x, allowed).alias("spans")))


def _may_hold_secrets(text: Column) -> Column:
    return text.rlike(CANDIDATE) | text.rlike(ASSIGNMENT)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All findings of a text as an array of structs (start, kind, end), in
    order; a null or empty text has none.  ``kind`` is 0 for assignments of six
    or more characters, 1 for access keys, 2 for hexadecimal strings and 3 for
    strings found by their entropy alone."""
    none = F.expr("CAST(array() AS array<array<struct<start:int,kind:int,end:int>>>)")

    def move(state: Column, part: Column) -> Column:
        spans = F.transform(part["spans"], lambda x: F.struct((x["start"] + state["at"]).alias("start"), x["kind"].alias("kind"), (x["end"] + state["at"]).alias("end")))
        held = F.when(F.size(spans) > 0, F.concat(state["spans"], F.array(spans))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(part["text"])).alias("at"), held.alias("spans"))

    found = F.aggregate(_parts(text, allowed), F.struct(F.lit(0).alias("at"), none.alias("spans")), move, lambda s: F.flatten(s["spans"]))
    return F.when(_may_hold_secrets(text), found).otherwise(F.flatten(none))


def mask_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every finding replaced by ``[SECRET]``, overlapping ones by
    one, and ``n_chars``, if there is such a column, counted anew for changed
    texts.  Nothing else changes."""
    name = free_name(docs, "masked_text")

    def masked(part: Column) -> Column:
        def cut(state: Column, x: Column) -> Column:
            kept = F.when(x["start"] >= state["at"], F.concat(F.substring(part["text"], state["at"] + 1, x["start"] - state["at"]), F.lit(MASK)))
            return F.struct(F.concat(state["out"], F.coalesce(kept, F.lit(""))).alias("out"), F.greatest(state["at"], x["end"]).alias("at"))

        start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
        return F.aggregate(part["spans"], start, cut, lambda s: F.concat(s["out"], F.substring(part["text"], s["at"] + 1, F.length(part["text"]))))

    text = F.col("text")
    found = docs.withColumn(name, F.when(_may_hold_secrets(text), F.array_join(F.transform(_parts(text, allowed), masked), "")).otherwise(text))
    if "n_chars" in docs.columns:
        count = F.length(name).cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.col(name) != text, count).otherwise(F.col("n_chars")))
    return found.withColumn("text", F.col(name)).select(*docs.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's findings: counts per pattern and all places."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, _KINDS))
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{_KINDS[kind]}")

    base = F.filter("found", lambda x: x["kind"] < 3)
    return docs.select("doc_id", *map(count, range(3)), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
