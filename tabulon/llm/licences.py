"""Licence notices in texts, by word bigrams, in SQL expressions alone.

A text is normalised to lower-case words, and parts of it are compared with
licence templates by the Dice coefficient of their sets of word bigrams. The
parts are its paragraphs, lines and sentences, and, as a notice may stand
anywhere in a longer line, windows of each template's length. A text like a
template shares one of a few telling words with it, so windows are laid only
where such a word comes to lie in its place. Of parts that overlap, the one
most like a template counts. Paragraphs without any telling word are not
compared at all; such a word is recognised in lower case, with a capital first
letter, or in capitals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The GNU licences: their names, kinds and versions.
GNU = (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
)
#: The Creative Commons licences: their short and full names.
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Notices by which texts state a licence, or that they reserve all rights. A
#: licence may have several. Licences with similar notices must all be here, as
#: a notice counts for the one that it is most like.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("All rights reserved", "All rights reserved."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in GNU),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, kind, version in GNU),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short, _ in CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"CC-{short}-{version[:3]}", f"This work is licensed under a Creative Commons {full} {version} License.") for short, full in CREATIVE_COMMONS for version in ("3.0 Unported", "4.0 International")),
)

#: Stand between the words of a text where a line and where a sentence ends.
LINE_END, SENTENCE_END = "\n", "\f"


def _words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, with the marks of its line and sentence ends."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ\f", "abcdefghijklmnopqrstuvwxyz ")
    marked = F.regexp_replace(lower, r"[.!?]+(?=[^\S\n])", SENTENCE_END)
    spaced = F.regexp_replace(F.regexp_replace(marked, r"[^\p{L}\p{N}\n\f]+", " "), r"([\n\f])", " $1 ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _is_mark(word: Column) -> Column:
    return word.isin(LINE_END, SENTENCE_END)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _bigrams(words: Column) -> Column:
    """The distinct bigrams of an array of words; one word is its own bigram."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.when(F.size(words) > 1, F.filter(pairs, lambda p: p.isNotNull())).otherwise(words))


def _parts(marked: Column, words: Column) -> Column:
    """``start`` and ``size`` of the whole, its lines and its sentences in ``words``, which are ``marked`` without its marks."""
    marks = F.filter(F.transform(marked, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda m: _is_mark(m["word"]))
    cuts = F.transform(marks, lambda m, i: F.struct(m["word"].alias("word"), (m["at"] - i).alias("at")))

    def between(ends: Column) -> Column:
        bounds = F.concat(F.array(F.lit(0)), F.transform(ends, lambda c: c["at"]), F.array(F.size(words)))
        return _with(bounds, lambda b: F.zip_with(F.slice(b, 1, F.size(b) - 1), F.slice(b, 2, F.size(b)), lambda i, j: F.struct(i.alias("start"), (j - i).alias("size"))))

    whole = F.array(F.struct(F.lit(0).alias("start"), F.size(words).alias("size")))
    return _with(cuts, lambda c: F.array_distinct(F.concat(whole, between(F.filter(c, lambda x: x["word"] == LINE_END)), between(c))))


def _apart(found: Column) -> Column:
    """Of notices that overlap, the best one; in the order of the text."""

    def add(kept: Column, new: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] < new["start"] + new["size"]) & (new["start"] < k["start"] + k["size"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    best_first = _with(F.sort_array(found, asc=False), lambda f: F.aggregate(f, F.slice(f, 1, 0), add))
    in_order = F.array_sort(F.transform(best_first, lambda n: F.struct(n["start"].alias("start"), n["score"].alias("score"), n["licence"].alias("licence"))))
    return F.transform(in_order, lambda n: F.struct(n["score"].alias("score"), n["licence"].alias("licence")))


def telling_words(sets: Sequence[Sequence[str]], least: float) -> list[str]:
    """Words of which every text alike one of the bigram sets has one or more.

    A text with a Dice coefficient of ``least`` shares a part of at least
    ``least / (2 - least)`` of a set's bigrams. Words are added, those that
    serve most sets first, until too few bigrams without any are left.
    """
    chosen: list[str] = []
    open_sets = [[set(bigram.split(" ")) for bigram in own] for own in sets]
    spare = [len(own) * least / (2 - least) for own in sets]
    while open_sets:
        gains = Counter(word for own in open_sets for word in {w for bigram in own for w in bigram if len(w) > 4})
        reach = Counter(word for own in open_sets for bigram in own for word in bigram if len(word) > 4)
        if not gains:
            return []
        word = max(gains, key=lambda w: (gains[w] * len(w) ** 2, reach[w], w))
        chosen.append(word)
        left = [([b for b in own if word not in b], need) for own, need in zip(open_sets, spare, strict=True)]
        left = [(own, need) for own, need in left if len(own) >= need]
        open_sets, spare = [own for own, _ in left], [need for _, need in left]
    return [word for word in chosen if not any(other != word and other in word for other in chosen)]


def find_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``notices``, the parts of the text
    that are alike a template to ``least`` or more, in order, each with the
    ``score`` and ``licence`` of the template that it is most like.

    A null or empty text has no notices. Repeated rows are each reported.
    """
    notices = F.array(*(F.lit(notice) for _, notice in templates)).cast("array<string>")
    plain = F.transform(notices, lambda n: F.filter(_words(n), lambda w: ~_is_mark(w)))
    worded, sets = docs.sparkSession.range(1).select(plain, F.transform(plain, _bigrams)).first()
    if not sets:
        return docs.select(key, F.expr("cast(array() as array<struct<score: double, licence: string>>)").alias("notices"))
    known = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(len(words)).alias("size"), F.lit(own).alias("bigrams")) for (name, _), words, own in zip(templates, worded, sets, strict=True)))

    places: dict[str, list[Column]] = {}
    for number, (words, own) in enumerate(zip(worded, sets, strict=True)):
        chosen = telling_words([own], least)
        for offset, word in enumerate(words):
            if not chosen or any(w in word for w in chosen):
                places.setdefault(word, []).append(F.struct(F.lit(number).alias("template"), F.lit(offset).alias("offset")))
    places_of = F.create_map(*(x for word, at in places.items() for x in (F.lit(word), F.array(*at))))

    def scored(bigrams: Column, template: Column, part: Column, size: Column) -> Column:
        shared = F.size(F.array_intersect(bigrams, template["bigrams"]))
        score = 2.0 * shared / (F.size(bigrams) + F.size(template["bigrams"]))
        return F.struct(score.alias("score"), size.alias("size"), (-part["start"]).alias("_earlier"), template["licence"].alias("licence"), part["start"].alias("start"))

    def of_similar_size(bigrams: Column) -> Column:
        return F.filter(known, lambda t: F.size(bigrams).between(F.size(t["bigrams"]) * (least / (2 - least)), F.size(t["bigrams"]) * ((2 - least) / least)))

    def of_parts(marked: Column, words: Column) -> Column:
        told = F.filter(_parts(marked, words), lambda p: F.exists(F.slice(words, p["start"] + 1, p["size"]), lambda w: w.isin(*places)))
        return F.flatten(F.transform(told, lambda p: _with(_bigrams(F.slice(words, p["start"] + 1, p["size"])), lambda b: F.transform(of_similar_size(b), lambda t: scored(b, t, p, p["size"])))))

    def of_windows(words: Column) -> Column:
        telling = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: x["word"].isin(*places))
        laid = F.transform(telling, lambda x: F.transform(places_of[x["word"]], lambda a: F.struct(F.greatest(x["at"] - a["offset"], F.lit(0)).alias("start"), a["template"].alias("template"))))
        return F.transform(
            F.array_distinct(F.flatten(laid)),
            lambda p: _with(known[p["template"]], lambda t: _with(_bigrams(F.slice(words, p["start"] + 1, t["size"])), lambda b: scored(b, t, p, t["size"]))),
        )

    def notices_in(paragraph: Column) -> Column:
        def among(marked: Column) -> Column:
            return _with(F.filter(marked, lambda w: ~_is_mark(w)), lambda words: _apart(F.filter(F.concat(of_parts(marked, words), of_windows(words)), lambda n: n["score"] >= least)))

        return _with(_words(paragraph), among)

    telling = telling_words(sets, least)

    def may_match(content: Column) -> Column:
        return reduce(Column.__or__, (content.contains(x) for w in telling for x in (w, w.capitalize(), w.upper())), F.lit(not telling))

    paragraphs = F.when(may_match(F.col(text)), F.filter(F.split(text, r"\n\s*\n"), may_match))
    return docs.select(key, F.flatten(F.transform(F.coalesce(paragraphs, F.array().cast("array<string>")), notices_in)).alias("notices"))
