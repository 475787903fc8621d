"""Tests for licence detection and inheritance from parent directories. All files are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from sponsorlens.llm.licences import scan_licences
from sponsorlens.operators.tables import create_summary_df
from tests.builders import collect_sorted
from tests.llm import corpora

FILES_SCHEMA = "path string, text string"

GPL_HEADER = """# Copyright (C) 2021 A. Person. All rights reserved.
#
# Frobnicator is free software; you can redistribute it and/or
# modify it under the terms of the GNU {}General Public License
# as published by the Free Software Foundation; either version {}
# of the License, or (at your option) any later version.

import os
"""
MIT_LICENCE_TEXT = """Copyright (c) 2020 Example Ltd

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def test_classifies_licence_notices_at_any_position(spark):
    filler = "\n".join(
        corpora.generate_text(random.Random(seed), 15) for seed in range(5000)
    )
    expected = {
        GPL_HEADER.format("", 2): "GPL-2.0",
        GPL_HEADER.format("", 3): "GPL-3.0",
        GPL_HEADER.format("Lesser ", 2.1): "LGPL-2.1",
        GPL_HEADER.format("Affero ", 3): "AGPL-3.0",
        MIT_LICENCE_TEXT: "MIT",
        "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": "BSD-3-Clause",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache Licence, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        f"{filler}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Copyright (c) 2020. All rights reserved.\nReleased under the MIT License.": "MIT",
        "She lost her driving license under the bridge, without permission to park.": None,
        "Licensed under the Frobnicator License.": None,
        filler: None,
        "": None,
        None: None,
    }
    files_df = create_summary_df(
        spark, [(f"{i:02}", text) for i, text in enumerate(expected)], FILES_SCHEMA
    )

    rows = sorted(scan_licences(files_df).collect())

    assert [row.licence for row in rows] == list(expected.values())


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_files_inherit_from_the_nearest_licence_file(request, session):
    rows = [
        ("app/LICENSE.md", MIT_LICENCE_TEXT),
        ("app/src/deep/main.py", "print()"),
        ("app/src/deep/main.py", "print()"),
        ("app/src/own.py", GPL_HEADER.format("", 2)),
        ("app/src/license.py", "Licensed under CC BY 4.0."),
        ("app/vendor/COPYING", GPL_HEADER.format("", 3)),
        ("./app//vendor/lib/a.c", None),
        ("app/vendor/lib/LICENSE", "To be decided."),
        ("app/vendored/b.c", ""),
        ("application/c.c", "int c;"),
        (None, "int d;"),
    ]
    files_df = create_summary_df(request.getfixturevalue(session), rows, FILES_SCHEMA)
    files_df = files_df.selectExpr("*", "0 AS licence")

    result_df = scan_licences(corpora.with_colliding_columns(files_df))

    assert collect_sorted(
        result_df.select("path", "licence", "origin", "licence_path")
    ) == [
        (None, None, "none", None),
        ("./app//vendor/lib/a.c", "GPL-3.0", "inherited", "app/vendor/COPYING"),
        ("app/LICENSE.md", "MIT", "own", "app/LICENSE.md"),
        ("app/src/deep/main.py", "MIT", "inherited", "app/LICENSE.md"),
        ("app/src/deep/main.py", "MIT", "inherited", "app/LICENSE.md"),
        ("app/src/license.py", "CC-BY-4.0", "own", "app/src/license.py"),
        ("app/src/own.py", "GPL-2.0", "own", "app/src/own.py"),
        ("app/vendor/COPYING", "GPL-3.0", "own", "app/vendor/COPYING"),
        ("app/vendor/lib/LICENSE", "GPL-3.0", "inherited", "app/vendor/COPYING"),
        ("app/vendored/b.c", "MIT", "inherited", "app/LICENSE.md"),
        ("application/c.c", None, "none", None),
    ]
    corpora.assert_colliding_columns_preserved(result_df)


def test_cosine_matches_dense_reference_and_root_licence_is_inherited(spark):
    templates = {
        "A": "licence alpha alpha shared",
        "B": "licence beta shared",
        "C": "licence c",
    }
    notice = "licence alpha shared shared unknown"

    def compute_tfidf(text: str) -> dict[str, float]:
        doc_freqs = Counter(
            word for template in templates.values() for word in set(template.split())
        )
        return {
            word: (1 + math.log(count)) * math.log(4 / max(doc_freqs[word], 1))
            for word, count in Counter(text.split()).items()
        }

    notice_vector = compute_tfidf(notice)
    template_vector = compute_tfidf(templates["A"])
    dot_product = sum(
        weight * template_vector.get(word, 0) for word, weight in notice_vector.items()
    )
    cosine = (
        dot_product
        / math.hypot(*notice_vector.values())
        / math.hypot(*template_vector.values())
    )
    files_df = create_summary_df(
        spark, [("LICENSE", notice), ("a/b", "")], FILES_SCHEMA
    )

    templates_df = create_summary_df(
        spark, templates.items(), "licence string, text string"
    )
    result_df = scan_licences(files_df, templates_df)

    assert (
        collect_sorted(result_df.select("licence", "cosine"))
        == [("A", pytest.approx(cosine, abs=1e-6))] * 2
    )
