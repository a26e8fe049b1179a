"""Finding licence notices in documents, with Spark SQL functions only.

A text is normalised to lower-case words.  Windows of it, wherever they begin
and end, are compared with licence templates by the Dice coefficient of their
word pairs.  A coefficient of at least t needs t / (2 - t) of a template's
pairs, so a template is tried only on texts that hold so many of them, and a text
without any of the templates' telling pairs is not searched at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

LEAST_DICE = 0.8


def _gnu(name: str, version: str | None = None, what: str = "program") -> tuple[str, ...]:
    brief = tuple(f"{x} under the GNU {name}" + f", version {version}." * bool(version) for x in ("Licensed", "This work is licensed"))
    if not version:
        return brief
    return *brief, (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    versions = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    out = {}
    for kind, name in kinds.items():
        work = f"This work is licensed under a Creative Commons {name}"
        out[f"CC-{kind}"] = (f"Licensed under CC {kind}.", f"{work} License.")
        for version, area in versions.items():
            out[f"CC-{kind}-{version}"] = (f"Licensed under CC {kind} {version}.", f"{work} {version} {area} License.", f"{work} {version} License.")
    return out


#: Common notices and the operative paragraphs of short licences.  Names without
#: a version are for notices that give none.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "GPL": _gnu("General Public License"),
    "AGPL": _gnu("Affero General Public License"),
    "LGPL": _gnu("Lesser General Public License"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, version 1.1.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL-1.0": (
        "Licensed under the Eclipse Public License, version 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons Zero 1.0 Universal License.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ),
    **_creative_commons(),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
}


def word_pairs(text: str) -> list[str]:
    """A template's distinct pairs of neighbouring words, sorted."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def least_shared(n: int, least: float = LEAST_DICE) -> int:
    """How many of a template's ``n`` pairs any close enough window holds."""
    return next(k for k in range(1, n + 1) if 2 * k / (k + n) >= least)


def telling_pairs(pairs: list[str], least: float = LEAST_DICE) -> list[str]:
    """The longest pairs of a template, which are rare elsewhere: so many that
    every close enough window holds one."""
    return sorted(pairs, key=lambda x: (-len(x), x))[: len(pairs) - least_shared(len(pairs), least) + 1]


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def license_notices(text: Column, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST_DICE) -> Column:
    """An array of structs (score, license), one per notice, in the order of
    the text.

    A notice is a window of words that is close enough to a template.  Of
    windows that overlap the one with the highest score counts, then the one with the
    longest template, then the last name.  A pair outside the template counts
    as often as it occurs.  A null or empty text has no notice.
    """
    known = [(name, pairs) for name, texts in sorted(templates.items()) for pairs in map(word_pairs, texts)]
    telling = sorted({x for _, pairs in known for x in telling_pairs(pairs, least)})
    vocabulary = sorted({x for _, pairs in known for x in pairs})
    shapes = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(least_shared(len(pairs), least)).alias("needed"), F.array(*map(F.lit, pairs)).alias("pairs"))
        for name, pairs in known
    ))
    window = "struct<score:double,size:int,license:string,first:int,last:int>"
    none = F.expr(f"CAST(array() AS array<{window}>)")

    def windows(hits: Column, shape: Column) -> Column:
        """Every close enough window of a text for one template.

        A window is never worse for taking in the whole of a run of neighbouring
        hits, so only whole runs are combined.  Each gap between runs holds a
        foreign pair, which bounds how many runs a close enough window can have."""
        size = F.size(shape["pairs"])
        most = F.floor((2 / least - 2) * size + 1e-9).cast("int") + 1

        def edges(own: Column, step: int) -> Column:
            """Indexes of hits without a neighbour at ``step``."""
            alone = F.transform(own, lambda x, i: F.when(F.coalesce(F.get(own, i + step)["at"] == x["at"] + step, F.lit(False)), None).otherwise(i))
            return F.filter(alone, lambda i: i.isNotNull())

        def score(own: Column, i: Column, j: Column) -> Column:
            first, last = F.get(own, i)["at"], F.get(own, j)["at"]
            shared = F.size(F.array_distinct(F.transform(F.slice(own, i + 1, j - i + 1), lambda x: x["pair"])))
            foreign = last - first - (j - i)
            return F.struct(
                (2 * shared / (shared + foreign + size)).alias("score"), size.alias("size"), shape["license"].alias("license"),
                first.alias("first"), last.alias("last"),
            )

        def combine(own: Column, begins: Column, ends: Column) -> Column:
            tried = F.transform(begins, lambda i, k: F.transform(F.slice(ends, k + 1, most), lambda j: score(own, i, j)))
            return F.filter(F.flatten(tried), lambda x: x["score"] >= least)

        own = F.filter(hits, lambda x: F.array_contains(shape["pairs"], x["pair"]))
        return _bind(own, lambda o: _bind(edges(o, -1), lambda begins: _bind(edges(o, 1), lambda ends: combine(o, begins, ends))))

    def choose(found: Column) -> Column:
        def add(chosen: Column, x: Column) -> Column:
            taken = F.exists(chosen, lambda y: (y["first"] <= x["last"]) & (x["first"] <= y["last"]))
            return F.when(taken, chosen).otherwise(F.concat(chosen, F.array(x)))

        best = F.aggregate(F.reverse(F.array_sort(found)), none, add)
        placed = F.array_sort(F.transform(best, lambda x: F.struct(x["first"], x["score"], x["license"])))
        return F.transform(placed, lambda x: F.struct(x["score"].alias("score"), x["license"].alias("license")))

    def search(pairs: Column) -> Column:
        placed = F.transform(pairs, lambda x, i: F.struct(i.alias("at"), x.alias("pair")))
        hits = F.filter(placed, lambda x: x["pair"].isin(vocabulary))

        def compare(hits: Column) -> Column:
            held = F.array_distinct(F.transform(hits, lambda x: x["pair"]))
            likely = _bind(held, lambda h: F.filter(shapes, lambda t: F.size(F.array_intersect(t["pairs"], h)) >= t["needed"]))
            return choose(F.flatten(F.transform(likely, lambda t: windows(hits, t))))

        return _bind(hits, compare)

    def pairs(words: Column) -> Column:
        return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z0-9]+"), F.lit(0))
    empty = F.expr("CAST(array() AS array<struct<score:double,license:string>>)")
    return _bind(_bind(words, pairs), lambda p: F.when(F.exists(p, lambda x: x.isin(telling)), search(p)).otherwise(empty))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licence of its closest notice (null if it has none),
    how close that is, and how many notices it holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", license_notices(F.col("text")).alias("notices"))
    best = F.array_max("notices")
    return docs.select("doc_id", best["license"].alias("license"), best["score"].alias("score"), F.size("notices").cast("long").alias("n_notices"))
