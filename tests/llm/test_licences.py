"""Licence scans on notices that the model has and has not seen."""

from __future__ import annotations

from kerbside.llm.licences import TEMPLATES, UNKNOWN, WORDINGS, scan_licences

UNSEEN = {
    "code is licensed under the apache license version 2.0": "Apache",
    "This book is released under the MIT license, see below": "MIT",
    "distributed under the GNU General Public License version 2": "GPL",
    "(c) 2020 A. Writer. All rights reserved.": "Proprietary",
}
#: Notices made up for the test and kept out of the model's texts; those under None grant nothing.
HELD_OUT = {
    "Apache": ("// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception", "The project is made available under version 2.0 of the Apache License.",
               "Dieses Projekt steht unter der Apache License 2.0", "This file is part of Lantern, which is covered by the Apache-2.0 licence."),
    "BSD": ("# SPDX-License-Identifier: BSD-2-Clause-Patent", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "You may use this under the terms of the simplified BSD license.", "license = \"BSD-3-Clause\""),
    "Creative Commons": ("SPDX-License-Identifier: CC-BY-NC-ND-4.0", "Photos are shared under a Creative Commons Attribution-ShareAlike licence.",
                         "Text is available under CC BY-SA 3.0 unless noted.", "To the extent possible under law, the author has waived all copyright via CC0."),
    "GPL": ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "This library is free software; you can redistribute it under the GNU Lesser General Public License 2.1.",
            "The plugin is GPLv3 or later.", "You should have received a copy of the GNU General Public License along with this program."),
    "MIT": ("-- SPDX-License-Identifier: MIT-0", "\"license\": \"MIT\",", "Copyright 2019 The Authors, MIT licensed.", "Use of this code is subject to the MIT/X11 license."),
    "Mozilla": ("<!-- SPDX-License-Identifier: MPL-2.0-no-copyleft-exception -->", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
                "The add-on is offered under the Mozilla Public Licence 1.1", "license: MPL-2.0"),
    "Proprietary": ("This software is proprietary and confidential.", "Unauthorized copying of this file, via any medium, is strictly prohibited.",
                    "(C) Lantern Ltd. All Rights Reserved Worldwide", "May not be copied or distributed without the prior written permission of Lantern Ltd."),
    "Eclipse": ("SPDX-License-Identifier: EPL-2.0 OR EPL-1.0", "The plug-in is provided under the Eclipse Public License, see epl-2.0.html"),
    "Boost": ("// SPDX-License-Identifier: BSL-1.0", "The headers are subject to the Boost Software License, version 1."),
    "ISC": ("license: ISC", "Lantern is available under the ISC licence."),
    "Unlicense": ("license = \"Unlicense\"", "This code is in the public domain, see the Unlicense file."),
    "zlib": ("SPDX-License-Identifier: Zlib", "The decoder comes with a zlib license."),
    None: ("The Apache web server was restarted twice.", "The town issued a liquor license to the new bar.", "Public opinion on voting rights has changed.",
           "She took the file without permission.", "A FreeBSD machine runs in the cellar.", "He studied under MIT professors for years.",
           "Firefox is made by Mozilla.", "SPDX-License-Identifier: NCSA", "The copyright office opens at nine.", "The judge revoked his licence to practise medicine."),
}
OTHER = ("The public library was open.", "A license to kill", "rights and wrongs", "word " * 3000 + "public", "")


def test_families_are_found_and_other_lines_left_alone(spark):
    known = [(t, f) for f, ts in TEMPLATES.items() for t in ts]
    lines = [*known, *UNSEEN.items(), *((o, None) for o in OTHER)]
    rows = [(i, f"An ordinary line.\n{t}\nAnother one", 0) for i, (t, _) in enumerate(lines)] + [(900, None, 0), (901, "", 0), (901, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, licences int")
    got = {r.doc_id: r.licences for r in scan_licences(df).collect()}
    for i, (text, family) in enumerate(lines):
        assert [(x.line, x.family) for x in got[i]] == ([(1, family)] if family else []), text
        if i < len(known):
            assert got[i][0].confirmed and got[i][0].probability > 0.5
    assert got[900] == got[901] == []
    assert scan_licences(df.where("false")).collect() == []


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_wrapped_notices_are_read_as_a_whole(spark):
    marked = lambda text, mark: "\n".join(mark + line for line in text.split("\n"))
    texts = {
        f"Title\n\n{MIT}\n\nThe end": [(2, "MIT")],
        f"/*\n{marked(BSD, ' * ')}\n */\nint x;": [(1, "BSD")],
        marked(f"A tool.\n\n{GPL}\n\n{BSD}", "# "): [(2, "GPL"), (7, "BSD")],
        "Licensed under the Apache\r\nLicense, Version 2.0.\r\n": [(0, "Apache")],
        # One-line notices among other lines of their paragraph, with and without full stops.
        "He went\nhome. It was\nlate.\nReleased under the MIT License.": [(3, "MIT")],
        "He went\nhome, it was\nReleased under the MIT License\nlate": [(2, "MIT")],
        "a: released under the MIT License\nb: licensed under the BSD 3-Clause License\nc: released under the MIT License": [(0, "MIT"), (1, "BSD"), (2, "MIT")],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.text: r.licences for r in scan_licences(df).collect()}
    for text, notices in texts.items():
        assert [(x.line, x.family) for x in got[text]] == notices, text
        assert all(x.confirmed for x in got[text]), text


def test_tags_are_found(spark):
    tags = {"MIT": "MIT", "Apache-2.0": "Apache", "GPL-2.0": "GPL", "BSD-3-Clause": "BSD", "MPL-2.0": "Mozilla", "CC-BY-4.0": "Creative Commons"}
    df = spark.createDataFrame([(k, f"// SPDX-License-Identifier: {k}\nint x;") for k in tags], "tag string, text string")
    got = {r.tag: [(x.line, x.family, x.confirmed) for x in r.licences] for r in scan_licences(df).collect()}
    assert got == {k: [(0, f, True)] for k, f in tags.items()}


def test_recall_on_notices_kept_out_of_training(spark):
    texts = {t: f for f, ts in HELD_OUT.items() for t in ts}
    model_texts = {t for known in (TEMPLATES, WORDINGS) for ts in known.values() for t in ts} | set(UNKNOWN)
    assert not model_texts & set(texts)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: [x.family for x in r.licences] for r in scan_licences(df).collect()}
    right = {f: sum(got[t] == ([f] if f else []) for t in ts) for f, ts in HELD_OUT.items()}
    assert right.pop(None) >= 9, right
    large = [n for f, n in right.items() if len(HELD_OUT[f]) == 4]
    assert min(large) >= 3 and sum(large) >= 25, right
    assert sum(right.values()) - sum(large) >= 9, right


def test_each_licence_of_a_choice_is_found(spark):
    texts = {
        "MIT OR Apache-2.0": ["Apache", "MIT"],
        "// SPDX-License-Identifier: (MIT OR BSD-3-Clause) AND Zlib": ["BSD", "MIT", "zlib"],
        "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option.": ["Apache", "MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
        "Released under the MIT License and tested on BSD systems.": ["MIT"],
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: sorted(x.family for x in r.licences) for r in scan_licences(df).collect()} == texts


def test_only_a_familys_own_words_confirm_it(spark):
    texts = {
        "This program is made available under the terms of the Eclipse Public License v2.0": "Eclipse",
        "Distributed under the Boost Software License, Version 1.0.": "Boost",
        "Licensed under the Artistic License 2.0.": None,
        "Licensed under the Lantern Public License 2.0.": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: [x.family for x in r.licences if x.confirmed] for r in scan_licences(df).collect()}
    assert got == {t: [f] if f else [] for t, f in texts.items()}


def test_no_python_runs_on_executors(spark):
    plan = scan_licences(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
