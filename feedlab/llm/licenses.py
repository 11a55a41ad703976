"""Licence notices in texts, by the Dice coefficient over word bigrams.

Every line of a text, every sentence also across lines, and the text as a whole, is compared with
notice templates in normal form: lower case, letters and digits only. Two bounds keep almost all text away from the comparison, and
neither loses a match. A passage can only be similar enough to templates of about its own number of
bigrams. And it must share so many bigrams with the template that at least one of a few telling
words stands in it; texts without any of these words are dropped by a plain search.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables

SIMILARITY = 0.8
ROUNDING = 1e-9

#: Usual wordings of licence notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
]


def template_bigrams(text: str) -> set[tuple[str, str]]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return set(zip(words, words[1:], strict=False))


def telling_words(templates: list[tuple[str, str]], similarity: float) -> list[str]:
    """A few words of which every passage similar enough to any template holds at least one.

    A match shares at least similarity / (2 - similarity) of a template's bigrams. Words are added,
    long ones first among equals, until fewer than that many bigrams of any template lack them all.
    """
    left = {i: template_bigrams(text) for i, (_, text) in enumerate(templates)}
    least = {i: max(1, math.ceil(len(b) * similarity / (2 - similarity) - 1e-9)) for i, b in left.items()}
    chosen: list[str] = []
    while open_ := [i for i in left if len(left[i]) >= least[i]]:
        gain: dict[str, int] = {}
        for i in open_:
            for word in {w for pair in left[i] for w in pair if len(w) > 5} or {w for pair in left[i] for w in pair}:
                gain[word] = gain.get(word, 0) + min(sum(word in pair for pair in left[i]), len(left[i]) - least[i] + 1) * len(word)
        best = max(gain, key=lambda w: (gain[w], w))
        chosen.append(best)
        left = {i: {pair for pair in b if best not in pair} for i, b in left.items()}
    return chosen


def bigrams(text: Column) -> Column:
    """The distinct word bigrams of a text, each as its two words with a space between."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def find_licenses(docs: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  similarity: float = SIMILARITY) -> DataFrame:
    """One row per licence notice: the columns of `docs` but its text, line (where the notice begins,
    from 1; 0 for the text as a whole), license (the most similar template's; the first by name of
    several), dice and notice (the passage).

    A sentence counts only where no line or text that is a notice holds it or stands in it, once however
    often it stands in the text. Texts without a notice, null and empty ones among them, give no rows; repeated
    rows give theirs each. A text of one line counts as that line. Columns of `docs` with these names
    are replaced.
    """
    names = ("line", "license", "dice", "notice")
    keep = [c for c in docs.columns if c != text_col and c not in names]
    text, words = F.col("__text"), telling_words(templates, similarity)
    known = F.array(*[
        F.struct(F.lit(name).alias("license"), F.array(*[F.lit(f"{a} {b}") for a, b in sorted(template_bigrams(wording))]).alias("bigrams"))
        for name, wording in templates])

    def may_match(passage: Column) -> Column:
        return reduce(or_, (F.lower(passage).contains(word) for word in words))

    def compared(passage: Column) -> Column:
        """The passage with its least distance to a template of about its size; null without one."""
        own = passage["own"]
        fits = lambda t: (F.size(t["bigrams"]) * similarity <= F.size(own) * (2 - similarity) + ROUNDING) & (F.size(own) * similarity <= F.size(t["bigrams"]) * (2 - similarity) + ROUNDING)
        distance = lambda t: -2.0 * F.size(F.array_intersect(t["bigrams"], own)) / (F.size(t["bigrams"]) + F.size(own))
        near = F.transform(F.filter("__known", fits), lambda t: F.struct(distance(t).alias("distance"), t["license"].alias("license")))
        return F.struct(passage["line"].alias("line"), passage["text"].alias("text"), F.array_min(near).alias("best"))

    def notices(passages: Column) -> Column:
        likely = F.transform(F.filter(passages, lambda p: may_match(p["text"])), lambda p: F.struct(p["line"].alias("line"), p["text"].alias("text"), bigrams(p["text"]).alias("own")))
        return F.filter(F.transform(likely, compared), lambda p: p["best"]["distance"] <= ROUNDING - similarity)

    passage = lambda line, part: F.struct(line.cast("int").alias("line"), part.alias("text"))
    lines = F.split(text, "\n")
    whole = F.when(F.size(lines) > 1, F.array(passage(F.lit(0), text))).otherwise(F.array().cast("array<struct<line:int,text:string>>"))
    sentences = F.array_distinct(F.split(text, r"(?<=[.!?:])\s+(?=[\p{Lu}(\"])"))
    begins = lambda part: F.size(F.split(F.substring(text, F.lit(1), F.greatest(F.position(part, text) - 1, F.lit(0))), "\n"))
    return (
        docs.select(*keep, F.col(text_col).cast("string").alias("__text")).where(may_match(text)).withColumn("__known", known)
        .withColumn("__found", notices(F.concat(whole, F.transform(lines, lambda part, i: passage(i + 1, part)))))
        .withColumn("__more", F.filter(notices(F.transform(sentences, lambda part: passage(F.lit(None), part))), lambda p: ~F.exists("__found", lambda q: F.contains(q["text"], p["text"]) | F.contains(p["text"], q["text"]))))
        .select(*keep, "__text", F.explode(F.concat("__found", "__more")).alias("__p"))
        .select(*keep, F.coalesce("__p.line", begins(F.col("__p.text"))).alias("line"), F.col("__p.best.license").alias("license"),
                (-F.col("__p.best.distance")).alias("dice"), F.col("__p.text").alias("notice"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in `documents`."""
    return find_licenses(tables.read(spark, tables_dir, "documents", "doc_id", "text"))
