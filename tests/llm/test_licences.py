"""Tests for licence detection. The copyright holders in these notices are fictional."""

import pytest

from pagemill.llm import jobs
from pagemill.llm.licence_rules import Licence
from pagemill.llm.licences import compile_rules, scan_licences
from tests.llm import corpus
from tests.support import assert_rows, table_rows

BSD_TEMPLATE = """/* Copyright 2020 Example Ltd.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. */"""
BSD_THIRD_CLAUSE = """* 3. Neither the name of Example nor the names of its contributors may be used to
 * endorse or promote products derived from this software without specific prior
 * written permission."""
GPL_GRANT = """# This program is free software; you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation; """
GPL_OR_LATER_CLAUSE = (
    "either version 2 of the License, or (at your option)\n# any later version. "
)
CASES = [
    (BSD_TEMPLATE.format("*"), ["BSD-2-Clause"], "permissive"),
    (BSD_TEMPLATE.format(BSD_THIRD_CLAUSE), ["BSD-3-Clause"], "permissive"),
    (GPL_GRANT + GPL_OR_LATER_CLAUSE, ["GPL-2.0"], "copyleft"),
    (GPL_OR_LATER_CLAUSE + GPL_GRANT, [], None),
    (GPL_GRANT + "One. Two. Three. " + GPL_OR_LATER_CLAUSE, [], None),
    (
        "Title\n// SPDX-License-Identifier: GPL-3.0-or-later\nint x",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("THIS WORK IS RELEASED\r\nUNDER THE MIT LICENCE!", ["MIT"], "permissive"),
    ("It is not released under the MIT License. We asked MIT for a license.", [], None),
    (
        "(c) 2021 Example, all rights reserved",
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    (
        f"All rights reserved. {corpus.generate_text(1, 20_000)}\nLicensed under CC BY-NC-SA 4.0.",
        ["CC-BY-NC-SA-4.0", "LicenseRef-All-Rights-Reserved"],
        "non_commercial",
    ),
    ("Licensed under MIT. Licensed under GPLv3. " * 2, ["GPL-3.0", "MIT"], "copyleft"),
]
LICENCE_BY_STATEMENT = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def test_notices_match_only_when_complete_and_in_order(spark):
    documents_df = corpus.make_documents_df(
        spark, [(n, case[0]) for n, case in enumerate(CASES)]
    )
    result_df = scan_licences(documents_df).select("doc_id", "licences", "category")
    assert_rows(result_df, [(n, *case[1:]) for n, case in enumerate(CASES)])


def test_matches_report_sentence_range(spark):
    documents_df = corpus.make_documents_df(
        spark, [(1, GPL_GRANT + "Hm. " + GPL_OR_LATER_CLAUSE)]
    )
    (match,) = scan_licences(documents_df).first().matches
    assert tuple(match) == ("GPL-2.0", "copyleft", 1, 3)


def test_edge_case_documents_match_no_licences(spark):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    result_df = scan_licences(documents_df)
    assert corpus.preserves_conflicting_columns(result_df)
    expected = [(*row, [], None, []) for row in corpus.EDGE_CASE_DOCUMENTS]
    assert_rows(result_df.drop(*corpus.CONFLICTING_COLUMNS), expected)


def test_job_detects_licences_without_shuffle_or_python_udfs(spark, large_dir):
    expected = [
        (
            row.doc_id,
            [
                name
                for line, name in LICENCE_BY_STATEMENT.items()
                if line in row.text.split("\n")
            ],
        )
        for row in table_rows(large_dir, "documents")
    ]
    result_df = jobs.declared_licences(spark, large_dir)
    assert_rows(result_df.select("doc_id", "licences"), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))


def test_compile_rules_rejects_sentence_without_cue_keyword():
    with pytest.raises(ValueError, match="cue"):
        compile_rules([Licence("Own", "permissive", notices=(("Do as you like",),))])
