"""Allowing and blocking URLs by host and path.

A rule is a host and the beginning of a path, such as ``example.org/es/``.  It
fits its host and all subdomains if the URL's path starts with its own.  Of
several fitting rules the longest decides: more host labels first, then more
path.  The rules form a trie over reversed host labels and path segments,
which is broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import add_column, free_name
from shelfcast.sources.tables import read_table

#: The broadcast rules may have this many characters in all.
MAX_RULE_CHARS = 64 << 20

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


class Node(NamedTuple):
    """Of a trie: the next labels or segments, and the rules that end here
    within a segment, by the part of it that they give."""

    hosts: dict
    paths: dict
    ends: dict


def build_trie(rules: list[tuple[str, str]]) -> Node:
    """``rules`` are (verdict, host/path).  Of equal rules, block wins."""
    if sum(len(rule) for _, rule in rules) > MAX_RULE_CHARS:
        raise ValueError(f"the rules have over {MAX_RULE_CHARS} characters; split them by host and filter in turn")
    root = Node({}, {}, {})
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.hosts.setdefault(label, Node({}, {}, {}))
        *segments, last = (slash + path).split("/")
        for segment in segments:
            node = node.paths.setdefault(segment, Node({}, {}, {}))
        if node.ends.get(last, ("",))[0] != "block":
            node.ends[last] = (verdict, rule)
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The (verdict, rule) that decides, if any fits."""
    segments, found, node = path.split("/"), None, root
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        found = _longest_path(node, segments) or found
    return found


def _longest_path(node: Node, segments: list[str]) -> tuple[str, str] | None:
    found = None
    for segment in segments:
        fits = [end for end in node.ends if segment.startswith(end)]
        if fits:
            found = node.ends[max(fits, key=len)]
        node = node.paths.get(segment)
        if node is None:
            break
    return found


def filter_urls(rows: DataFrame, rules=RULES, otherwise: str = "allow", into: str = "url_filter") -> DataFrame:
    """``rows`` with a struct column ``into`` of host, path, rule and verdict.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path from there to ``?``, ``#`` or the end.
    A null url or one without ``://`` has an empty host and path and fits no
    rule.  Where no rule fits, ``rule`` is null and ``otherwise`` the verdict.
    """
    place = free_name(rows, into + "_place")
    trie = rows.sparkSession.sparkContext.broadcast(build_trie(list(rules)))
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)

    def judge(batch: pa.RecordBatch) -> pa.Array:
        places = batch.column(place).to_pylist()
        found = [longest_match(trie.value, x["host"], x["path"]) for x in places]
        return pa.array(
            [x | {"rule": f and f[1], "verdict": f[0] if f else otherwise} for x, f in zip(places, found)],
            pa.struct([(x, pa.string()) for x in ("host", "path", "rule", "verdict")]),
        )

    placed = rows.drop(into).withColumn(place, F.struct(lower.alias("host"), path.alias("path")))
    return add_column(placed, into, "struct<host:string,path:string,rule:string,verdict:string>", judge, (place,))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    return filter_urls(read_table(spark, base_dir, "pages").select("page_id", "url")).select("page_id", "url_filter.*")
