"""Licence notices in documents: a trained paragraph classifier, confirmed against templates."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices of each licence family, as they are usually worded.
TEMPLATES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "BSD": ("Licensed under the BSD 3-Clause License.", "Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "Boost": ("Distributed under the Boost Software License, Version 1.0.",
              "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    "Creative Commons": ("Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "Eclipse": ("Licensed under the Eclipse Public License 2.0.",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL version 2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "ISC": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "Mozilla": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
    "Proprietary": ("All rights reserved.", "Copyright, all rights reserved. No part of this work may be reproduced without written permission."),
    "Unlicense": ("Released under the Unlicense.", "This is free and unencumbered software released into the public domain."),
    "zlib": ("Released under the zlib License.",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
}
#: Short names and identifiers of each family, as tags and sentences give them.
NAMES = {
    "Apache": ("Apache-2.0", "Apache License", "Apache License 2.0", "Apache 2.0", "Apache Software License"),
    "BSD": ("BSD", "BSD-2-Clause", "BSD-3-Clause", "New BSD", "0BSD"),
    "Boost": ("BSL-1.0", "Boost Software License", "Boost Software License 1.0"),
    "Creative Commons": ("CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-3.0", "CC0-1.0", "CC0", "Creative Commons", "Creative Commons Zero"),
    "Eclipse": ("EPL-1.0", "EPL-2.0", "Eclipse Public License", "Eclipse Public License 2.0"),
    "GPL": ("GPL", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPLv2", "GPLv3", "LGPL", "LGPL-2.1", "LGPL-3.0-or-later",
            "LGPLv3", "AGPL", "AGPL-3.0", "AGPL-3.0-only", "AGPLv3", "GNU GPL", "GNU General Public License", "GNU Affero General Public License", "GNU Lesser General Public License"),
    "ISC": ("ISC", "ISC License"),
    "MIT": ("MIT", "MIT License", "Expat"),
    "Mozilla": ("MPL-2.0", "MPL 1.1", "Mozilla Public License", "Mozilla Public License 2.0"),
    "Proprietary": ("Proprietary", "LicenseRef-Proprietary"),
    "Unlicense": ("Unlicense", "The Unlicense"),
    "zlib": ("Zlib", "zlib License", "zlib/libpng License"),
}
#: Ways to name a licence.
NAMED = ("SPDX-License-Identifier: {}", "License: {}", "{} license", "{}", "{} licensed", "Licensed under {}", "Released under the {}", "Distributed under the terms of the {} license")
#: More wordings of each family, to learn from.
WORDINGS = {
    "Apache": ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements"),
    "BSD": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice", "Governed by a BSD-style license"),
    "Boost": ("See accompanying file LICENSE_1_0.txt or a copy at the Boost Software License site", "Use, modification and distribution are subject to the Boost Software License"),
    "Creative Commons": ("Available under the Creative Commons Attribution-ShareAlike License", "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/",
                         "Dedicated to the public domain under CC0 1.0 Universal"),
    "Eclipse": ("All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
                "The Eclipse Public License is available at http://www.eclipse.org/legal/epl-v10.html"),
    "GPL": ("You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "See the GNU General Public License for more details.",
            "Either version 2 of the License, or (at your option) any later version, as published by the Free Software Foundation"),
    "ISC": ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    "MIT": ("Use of this source code is governed by an MIT-style license", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "Mozilla": ("The contents of this file are subject to the Mozilla Public License Version 1.1", "You can obtain a copy of the MPL at https://mozilla.org/MPL/2.0/"),
    "Proprietary": ("This file is proprietary and may not be shared.", "Proprietary and confidential information of the company", "Unauthorized use, copying or distribution is prohibited.",
                    "No part may be copied without prior written permission of the owner."),
    "Unlicense": ("For more information, please refer to the Unlicense site", "In jurisdictions that recognize copyright laws, the authors of this software dedicate any and all copyright interest in the software to the public domain."),
    "zlib": ("This software is under the zlib/libpng license", "This notice may not be removed; permission is granted to anyone to use this software"),
}
#: Names and wordings that only one family has, as patterns over words parted by spaces. No notice is confirmed without.
OWN = {
    "Apache": r"\bapache\b",
    "BSD": r"\b0?bsd\b|\bredistribution and use in source and binary\b|\bredistributions (?:of source code|in binary form) must\b",
    "Boost": r"\bboost software\b|\bbsl 1\.0\b|\bany person or organization obtaining a copy\b",
    "Creative Commons": r"\bcreative commons\b|\bcreativecommons\b|\bcc0\b|\bcc by\b",
    "Eclipse": r"\beclipse public\b|\bepl\b",
    "GPL": r"\b[al]?gpl(?:v?\d\S*)?\b|\bgnu (?:affero |lesser |library )?general public\b",
    "ISC": r"\bisc\b|\bpermission to use copy modify and(?:/or)? distribute this software\b",
    "MIT": r"\bmit\b|\bexpat\b|\bany person obtaining a copy\b",
    "Mozilla": r"\bmozilla public\b|\bmpl\b",
    "Proprietary": r"\ball rights reserved\b|\bproprietary\b|\bwritten permission\b",
    "Unlicense": r"\bunlicense\b|\bfree and unencumbered software\b",
    "zlib": r"\bzlib\b|\bpermission is granted to anyone to use this software\b",
}
#: Licences of no family above. Ways to name them teach the unknown class.
OTHER_NAMES = ("Artistic License 2.0", "EUPL-1.2", "PostgreSQL License", "Microsoft Public License", "CDDL-1.0", "Open Font License", "Python Software Foundation License",
               "Common Public License", "WTFPL", "LicenseRef-Other")
#: Sentences with words of licence notices that grant nothing.
UNKNOWN = ("He lost his driving license last year.", "You need a license to fish here.", "The public has rights and conditions to meet.",
           "Permission to enter was refused.", "The software is free.", "Copyright law is hard to read.", "She reserved all seats on the right.",
           "The commons committee released a version of the report.", "Redistribution of income was the subject.", "Rights were reserved for members.",
           "License: see below", "The license was issued by the city.", "He holds a pilot license.",
           "Apache Spark runs the job.", "The Apache helicopter landed.", "We installed an Apache server.", "Mozilla released a browser.", "FreeBSD and OpenBSD are systems.",
           "A BSD system was booted.", "He worked under MIT researchers.", "Proprietary formats are hard to read.", "Unauthorized persons must leave.", "They left without permission.",
           "Public rights of way cross the field.", "Human rights are public matters.", "The copyright of the song was sold.",
           "A solar eclipse was seen by the public.", "The Eclipse editor opens the project.", "The boost to public spending came late.", "The council gave permission for a new bridge, and the public was asked about its height.",
           "Drivers must renew their license every ten years, and the fee depends on their age.", "The museum is open to the public on weekdays, and members may bring a guest.",
           "The bank asked for written consent before the rights to the house were sold.", "Teachers want more rights at work, while parents want longer public holidays.",
           "The paper was made public after its authors gave permission.", "Our license to run the radio station ends in May.")
#: Every feature holds one of these, so a paragraph without them has no features.
ANCHORS = ("licen", "copyright", "rights", "permission", "redistribut", "public", "gpl", "cc by", "cc-by", "cc0",
           "creative commons", "apache", "bsd", "mozilla", "mpl 1", "mpl 2", "mpl-1", "mpl-2", "under mit", "under the mit", "mit or ", "proprietary", "unauthori", "eclipse public", "boost software")
#: Hyphens part words, so that identifiers read like names.
WORD = r"[a-z0-9][a-z0-9.+/]*[a-z0-9]|[a-z0-9]"
FAMILIES = tuple(TEMPLATES)
#: Each family's names within a lower-case text, longest first, and lines that give a choice of licences or several
#: at once: with the word licence, or made of names alone.
NAME_OF = {f: r"(?<![a-z0-9-])(?:" + "|".join(re.escape(n.lower()) for n in sorted(NAMES[f], key=len, reverse=True)) + r")(?![a-z0-9])" for f in FAMILIES}
_ANY = f"(?:{'|'.join(NAME_OF.values())})"
CHOICE = rf"(?:licen|dual).*{_ANY}.{{0,24}}?(?:\b(?:or|and)\b|[/|])\W*(?:(?:the|under|either|a) )*{_ANY}|^\W*{_ANY}(?:\W+(?:or|and)\W+{_ANY})+\W*$|{_ANY}.{{0,24}}?\b(?:or|and) (?:the )?{_ANY}.*licen"
#: The number before each line, and the line feeds that end a passage: after a sentence, and before a line without words.
NUMBER = r"(?:^|\n)\d+\t"
PASSAGE_END = r"(?<=(?:[\p{L}\p{N}]{2}|\d)[.!?][^\p{L}\p{N}\n]{0,4})\n|\n(?=\d+\t[^\p{L}\p{N}\n]*(?:\n|$))"


def split_words(text: str) -> list[str]:
    """The words in lower case and American spelling."""
    return re.findall(WORD, text.lower().replace("licence", "license"))


def ngrams(text: str) -> set[str]:
    """Runs of one to three words with an anchor in them."""
    words = split_words(text)
    runs = (" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return {r for r in runs if any(a in r for a in ANCHORS)}


@cache
def model() -> tuple[dict[str, list[float]], list[float]]:
    """Weights of each n-gram and offsets for the families and, last, for an unknown notice.

    Multinomial logistic regression on the templates, names and other wordings, whole and with
    words left out. The unknown class learns from other sentences and from remains too short to tell families
    apart. A temperature fitted on variants kept aside makes the probabilities honest.
    """
    rng, rows = np.random.default_rng(7), []
    others = [way.format(name) for name in OTHER_NAMES for way in NAMED]
    named = {f: [way.format(name) for name in NAMES[f] for way in NAMED] for f in FAMILIES}
    for k, texts in enumerate([*[(*TEMPLATES[f], *WORDINGS[f], *named[f]) for f in FAMILIES], (*UNKNOWN, *others)]):
        for text in texts:
            words = text.split()
            rows += [(ngrams(text), k, i) for i in range(3)]
            for i in range(4 if text in (named[FAMILIES[k]] if k < len(FAMILIES) else others) else 12):
                kept = [w for w in words if rng.random() > 0.12]
                rows.append((ngrams(" ".join(kept)), k, i))
    rows = [r for r in rows if r[0]] + [(set(), len(FAMILIES), i) for i in range(12)]
    names = sorted(set().union(*(r for r, _, _ in rows)))
    place = {n: i for i, n in enumerate(names)}
    x, y = np.zeros((len(rows), len(names) + 1)), np.eye(len(FAMILIES) + 1)[[k for _, k, _ in rows]]
    x[:, -1] = 1
    for i, (found, _, _) in enumerate(rows):
        x[i, [place[n] for n in found]] = 1
    aside, w = np.array([i % 4 == 3 for _, _, i in rows]), np.zeros((len(names) + 1, y.shape[1]))

    def likely(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        z = np.exp((s := x @ w) - s.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    # Every class weighs the same, however many names it has. Momentum lets rare n-grams find their weight in few steps.
    seen, of, step = x[~aside], y[~aside], np.zeros_like(w)
    share = (of / of.sum(axis=0) / of.shape[1]).sum(axis=1, keepdims=True)
    for _ in range(400):
        step = 0.95 * step - 0.5 * (seen.T @ (share * (likely(seen, w) - of)) + 3e-5 * w)
        w += step
    loss = lambda t: -np.log(np.maximum(1e-9, (likely(x[aside], w * t) * y[aside]).sum(axis=1))).mean()
    w = w * min(np.linspace(0.3, 3, 28), key=loss)
    return {n: w[i].round(6).tolist() for n, i in place.items()}, w[-1].round(6).tolist()


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchored(text: Column) -> Column:
    return F.greatest(*[F.contains(text, F.lit(a)) for a in ANCHORS])


def _classified(passage: Column) -> Column:
    """``(family, probability, confirmed)`` of a lower-case passage; the family is null if unknown."""
    weights, offsets = model()
    table = F.from_json(F.lit(json.dumps(weights)), "map<string,array<double>>")
    zero = _numbers([0.0] * len(offsets))
    run = lambda words, n: F.regexp_extract_all(F.array_join(words, " "), F.lit(r"(?<!\S)(?=(\S+" + r" \S+" * (n - 1) + "))"), F.lit(1))
    found = lambda words: F.array_distinct(F.concat(*[F.filter(run(words, n), _anchored) for n in (1, 2, 3)]))
    score = lambda words: F.aggregate(
        found(words), _numbers(offsets), lambda total, n: F.zip_with(total, F.coalesce(F.element_at(table, n), zero), lambda a, b: a + b))
    odds = lambda s: F.transform(s, lambda v: F.exp(v - F.array_max(s)))
    templates = F.from_json(F.lit(json.dumps([[sorted(set(split_words(t))) for t in (*TEMPLATES[f], *NAMES[f])] for f in FAMILIES])), "array<array<array<string>>>")

    def verdict(odds: Column, words: Column) -> Column:
        top, of = F.array_max(odds), F.array_position(odds, F.array_max(odds)).cast("int")
        close = F.exists(F.coalesce(F.get(templates, of - 1), F.array(F.array(F.lit("")))),
                         lambda t: F.size(F.array_intersect(t, words)) >= 0.75 * F.size(t))
        own = F.rlike(F.array_join(words, " "), F.get(F.array(*[F.lit(OWN[f]) for f in FAMILIES]), of - 1))
        return F.struct(F.get(F.array(*map(F.lit, FAMILIES)), of - 1).alias("family"),
                        (top / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)).alias("probability"), (close & F.coalesce(own, F.lit(False))).alias("confirmed"))

    words = F.regexp_extract_all(passage, F.lit(WORD), F.lit(0))
    return _bound(words, lambda w: _bound(score(w), lambda s: _bound(odds(s), lambda o: verdict(o, w))))


def _alternatives(line: Column) -> Column:
    """The licences between which a line gives a choice, as lines of their own; otherwise the line itself."""
    names = F.filter(F.array(*[F.regexp_extract(line.text, NAME_OF[f], 0) for f in FAMILIES]), lambda n: n != "")
    each = F.transform(names, lambda n: F.struct(line.line.alias("line"), F.concat(F.lit("license: "), n).alias("text")))
    return F.when(F.rlike(line.text, F.lit(CHOICE)), each).otherwise(F.array(line))


def _notices(passage: Column, least: float) -> Column:
    """The notices of a passage of numbered lines: what it says as a whole, and lines that are notices of their own."""
    lines = F.filter(F.transform(F.split(passage, "\n"), lambda p: F.struct(
        F.substring_index(p, "\t", 1).cast("int").alias("line"), F.regexp_replace(p, NUMBER, " ").alias("text"))), lambda p: _anchored(p.text))
    whole = F.struct(F.lit(-1).alias("line"), F.regexp_replace(passage, NUMBER, " ").alias("text"))
    judged = F.transform(F.concat(F.array(whole), F.flatten(F.transform(lines, _alternatives))), lambda p: _bound(_classified(p.text), lambda v: F.struct(
        p.line.alias("line"), *[v[c].alias(c) for c in ("family", "probability", "confirmed")])))
    known = lambda v: v.family.isNotNull() & (v.probability >= least)

    def chosen(all_: Column) -> Column:
        top, single = F.get(all_, F.lit(0)), F.filter(all_, lambda v: (v.line >= 0) & known(v))
        same = F.filter(single, lambda v: v.confirmed & (v.family == top.family))
        other = F.filter(single, lambda v: v.confirmed & (v.family != top.family))
        # A wrapped notice starts at the first line that sounds like one and is not another family's.
        start = F.filter(all_, lambda v: (v.line >= 0) & v.family.isNotNull() & ~(known(v) & v.confirmed & (v.family != top.family)))
        line = F.coalesce(F.get(start, F.lit(0)).line, F.get(all_, F.lit(1)).line, F.substring_index(passage, "\t", 1).cast("int"))
        joined = F.array(F.struct(line.alias("line"), *[top[c].alias(c) for c in ("family", "probability", "confirmed")]))
        return F.when(known(top), F.concat(F.when(F.size(same) > 1, same).otherwise(joined), other)).otherwise(single)

    return _bound(judged, chosen)


def scan_licences(documents: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """``documents`` with ``licences``: the licence notices in each text.

    ``licences`` is an array of ``(line, family, probability, confirmed)`` by the line, from 0,
    in which the notice starts. Notices are often wrapped, so lines are joined into passages,
    which end at blank lines, at comment lines without words, and at lines that end a sentence.
    Each passage is classified as a whole. Lines that are confirmed notices by themselves, of
    another family or several of the same, are listed one by one. So are the licences of a line
    that names more than one, such as ``MIT OR Apache-2.0``.

    A passage that is likelier no known notice, or whose family is less likely than ``least``,
    is left out. ``confirmed`` says that three quarters of the words of one of the family's
    templates, or of one of its names, occur in it, and a name or wording that no other family has.

    All of it is Spark SQL expressions on the row itself, so nothing is shuffled. Null and
    empty texts have an empty array. A ``licences`` column in the input is replaced.
    """
    lower = F.replace(F.lower(F.col(text).cast("string")), F.lit("licence"), F.lit("license"))
    numbered = F.array_join(F.transform(F.split(lower, "\n"), lambda p, i: F.concat(i.cast("string"), F.lit("\t"), p)), "\n")
    passages = F.filter(F.split(numbered, PASSAGE_END), _anchored)
    found = F.array_sort(F.flatten(F.transform(passages, lambda p: _notices(p, least))))
    none = F.expr("cast(array() as array<struct<line:int,family:string,probability:double,confirmed:boolean>>)")
    return documents.withColumn("licences", F.when(_anchored(lower), found).otherwise(none))
