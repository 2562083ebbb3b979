"""Find the licence of each file: from its own notice, or from the nearest licence file above.

Each line and each paragraph of a text is compared with the templates of known licences: the opening
of their texts, their standard headers, tags and usual short notices. They are compared by the
cosine of their word weights: count times inverse document frequency among the templates. Words
in no template weigh most, and very common ones nothing. To reach the wanted cosine, a text must
hold at least one of a few long words of a template; only such texts are compared, and no match is
lost. The best match decides. A file without a notice takes over that of the nearest licence file in
its folder or one above. Folders are matched by joins on each folder's ancestors, so a folder with
very many files counts once.

Nulls and odd rows: a null or empty text has no notice, and texts are read whole, however long. A null
path lies in no folder. Equally good matches go to the licence, then the file path, that comes first.
Repeated rows come back as often as they occur. Columns other than ``file_id``, ``path`` and ``text``
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import save

SIMILARITY = 0.7
# How each licence is called in notices, by its public short identifier.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, v. 2.0",
}
PHRASES = ["SPDX-License-Identifier: {id}", "Licensed under the {name}", "This work is licensed under a {name}", "Released under the {name}", "Distributed under the terms of the {name}"]
# The first paragraph of licence texts and of the headers that licences ask for.
OPENINGS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
TEMPLATES = OPENINGS + [(i, phrase.format(id=i, name=name)) for i, name in NAMES.items() for phrase in PHRASES]
# Paragraphs end at lines without letters or digits, comment marks included.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
# Words too common to tell a notice from other lines; they weigh nothing.
COMMON = ("a", "and", "are", "in", "is", "of", "or", "the", "this", "to", "under", "use", "v", "with")
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"


def weights(templates: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]], float]:
    """Weight of each word, unit vector of each template, and weight of words in none."""
    words = [Counter(w for w in re.findall(WORD, text.lower()) if w not in COMMON) for _, text in templates]
    spread = Counter(w for found in words for w in found)
    rarity = {w: 1 + log((1 + len(templates)) / (1 + n)) for w, n in spread.items()}
    vectors = []
    for found in words:
        size = sqrt(sum((n * rarity[w]) ** 2 for w, n in found.items()))
        vectors.append({w: n * rarity[w] / size for w, n in found.items()})
    return rarity, vectors, 1 + log(1 + len(templates))


def anchors(vectors: list[dict[str, float]], similarity: float) -> set[str]:
    """Words of which a text needs at least one to be as similar as wanted to any template.

    Long words are taken first, since few texts hold them. What a template has besides its
    anchors carries too little weight to reach the wanted cosine.
    """
    found = set()
    for vector in vectors:
        rest = 1.0
        for word, weight in sorted(vector.items(), key=lambda x: (-len(x[0]), x[0])):
            if rest < similarity**2 - 1e-9:
                break
            found.add(word)
            rest -= weight**2
    return found


def folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def parts_of(files: DataFrame, needed: Column) -> DataFrame:
    """The lines of each text, and its paragraphs of several lines, that hold a ``needed`` word."""
    lower = files.select("file_id", "path", F.lower("text").alias("text")).where(F.rlike("text", needed))
    lines = lower.select("file_id", "path", F.posexplode(F.split("text", "\n")).alias("part", "text"))
    paragraphs = lower.select("file_id", "path", F.posexplode(F.split("text", PARAGRAPH_END)).alias("number", "text")).where(F.contains("text", F.lit("\n")))
    return lines.unionByName(paragraphs.select("file_id", "path", (-1 - F.col("number")).alias("part"), "text")).where(F.rlike("text", needed))


def own_notices(files: DataFrame, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """``file_id``, ``path`` and the best matching ``licence`` with its ``score``."""
    rarity, vectors, other = weights(templates)
    spark = files.sparkSession
    needed = F.lit("(?<![a-z0-9])(?:" + "|".join(re.escape(w) for w in sorted(anchors(vectors, similarity))) + ")(?![a-z0-9])")
    names = ("word", "template", "licence", "share", "rarity")
    rows = [(w, i, licence, share, rarity[w]) for i, ((licence, _), vector) in enumerate(zip(templates, vectors, strict=True)) for w, share in vector.items()]
    kind = "array<struct<word: string, template: int, licence: string, share: double, rarity: double>>"
    terms = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, row, strict=True)) for row in rows])), kind)))
    texts = parts_of(files, needed).select("file_id", "path", "part", F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"))
    # What a text holds in no template bounds its cosine; most long ones can't reach the wanted one.
    own = F.size(F.filter("words", lambda w: w.isin(*rarity))) * max(rarity.values())
    foreign = F.size(F.array_except("words", F.array(*map(F.lit, [*rarity, *COMMON])))) * other**2
    words = texts.where(own * own * (similarity**-2 - 1) >= foreign - 1e-9).select("file_id", "path", "part", F.explode("words").alias("word"))
    counted = save(words.where(~F.col("word").isin(*COMMON)).groupBy("file_id", "path", "part", "word").count(), "words")
    rare = terms.select("word", "rarity").distinct()
    weighed = counted.join(rare, "word", "left").withColumn("weight", F.col("count") * F.coalesce("rarity", F.lit(other))).drop("rarity")
    sizes = weighed.groupBy("file_id", "path", "part").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size"))
    shared = weighed.join(terms, "word").groupBy("file_id", "path", "part", "template", "licence").agg(F.sum(F.col("weight") * F.col("share")).alias("shared"))
    keys = F.expr("file_id <=> of AND path <=> at AND part = on")
    return (
        shared.join(sizes.toDF("of", "at", "on", "size"), keys)
        .withColumn("score", F.least(F.col("shared") / F.col("size"), F.lit(1.0)))
        .where(F.col("score") >= similarity)
        .groupBy("file_id", "path")
        .agg(F.min(F.struct((-F.round("score", 9)).alias("order"), "licence", "score")).alias("best"))
        .select("file_id", "path", "best.licence", "best.score")
    )


def folder_licences(files: DataFrame, own: DataFrame) -> DataFrame:
    """For each folder its nearest licence file's ``given`` licence and path ``given_by``."""
    granted = own.where(F.rlike(F.substring_index("path", "/", -1), F.lit(LICENCE_FILE))).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min(F.struct("path", "licence")).alias("grant")
    )
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return (
        files.where("path IS NOT NULL")
        .select(folder(F.col("path")).alias("folder"))
        .distinct()
        .select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(granted, "above")
        .groupBy("folder")
        .agg(F.max_by("grant", F.length("above")).alias("grant"))
        .select("folder", F.col("grant.licence").alias("given"), F.col("grant.path").alias("given_by"))
    )


def licensed(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``file_id``, ``path``, ``licence`` (null if none), ``score`` of the own notice, ``given_by``.

    ``given_by`` is the path of the licence file if the licence comes from one above.
    """
    files = files.select("file_id", F.col("path").cast("string"), F.col("text").cast("string"))
    own = save(own_notices(files, templates, similarity), "notices")
    found = files.select("file_id", "path", folder(F.col("path")).alias("folder")).join(
        own.toDF("of", "at", "own", "score"), F.expr("file_id <=> of AND path <=> at"), "left"
    )
    return found.join(folder_licences(files, own), "folder", "left").select(
        "file_id", "path", F.coalesce("own", "given").alias("licence"), "score", F.when(F.col("own").isNull(), F.col("given_by")).alias("given_by")
    )
