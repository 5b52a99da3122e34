import textwrap
from importlib import metadata
from importlib.resources import files

from roomtide.llm.licence_catalogue import ALL_RIGHTS_RESERVED
from roomtide.llm.licences import read_catalogue, scan_licences
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows, random_text


def terms(licence):
    return files("roomtide.llm").joinpath("licence_texts", f"{licence}.txt").read_text()


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders and modified licences are fictional.
    commented_mit = textwrap.fill(
        terms("MIT").upper(), 50, initial_indent="# ", subsequent_indent="# "
    )
    bsd_variant = (
        terms("BSD-3-Clause").replace("HOLDER OR", "OWNER OR").replace("1. ", " * ")
    )
    cases = [
        (
            f"MIT Licence\r\n# Copyright (c) 2020 Example Ltd\n{commented_mit}",
            ["MIT"],
            True,
        ),
        (
            f"© 1999 Nobody. All rights reserved.\n{bsd_variant}",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
            True,
        ),
        (terms("ISC").replace(" and this", " & this"), ["ISC"], True),
        (terms("BSD-2-Clause"), ["BSD-2-Clause"], True),
        (terms("MIT").replace("free of charge", "for a fee"), [], False),
        (terms("MIT") + "Not for commercial use.", [], False),
        (
            f"{random_text(1, 30_000)}\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0"],
            False,
        ),
        (
            "Intro\n\nLicenced under the Apache\nLicence, Version 2.0\n\nEnd",
            ["Apache-2.0"],
            False,
        ),
        (
            "This work is licensed under the GNU General Public License v3.",
            ["GPL-3.0"],
            True,
        ),
        (
            "// SPDX-License-Identifier: MPL-2.0\nReleased under MIT.",
            ["MIT", "MPL-2.0"],
            False,
        ),
        ("This is not released under the MIT License.", [], False),
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)]
    expected = [
        (n, licences, is_full_match)
        for n, (_, licences, is_full_match) in enumerate(cases)
    ]
    expected += [(doc_id, [], False) for doc_id, _ in set(edge_case_rows())]
    assert_same_rows(
        scan_licences(make_corpus(spark, rows + edge_case_rows())), expected
    )


def test_custom_catalogue_handles_duplicate_and_blank_texts(spark, no_broadcasts):
    entries = [("b", "Ours alone."), ("a", "OURS, alone"), ("a", "ours alone")]
    entries += [("blank", "--"), ("null", None)]
    catalogue = spark.createDataFrame(entries, "licence string, text string")
    result = scan_licences(make_corpus(spark, [(1, "ours\nalone"), (2, "")]), catalogue)
    assert_same_rows(result, [(1, ["a", "b"], True), (2, [], False)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_corpus(spark, [])).count() == 0


def test_detects_standard_headers_in_code_comments(spark):
    # The source files and copyright holders are fictional.
    apache_source = """/*
     * Copyright 2031 Example Ltd
     *
     * Licensed under the Apache License, Version 2.0 (the "License");
     * you may not use this file except in compliance with the License.
     * You may obtain a copy of the License at
     *
     *     http://www.apache.org/licenses/LICENSE-2.0
     */
    class Room {}"""
    lgpl_source = """# Copyright (C) 2031 Example Ltd
    #
    # This library is free software; you can redistribute it and/or
    # modify it under the terms of the GNU Lesser General Public
    # Licence as published by the Free Software Foundation; either
    # version 2.1 of the Licence, or (at your option) any later version.

    import sys"""
    rows = [
        (1, apache_source),
        (2, lgpl_source),
        (3, lgpl_source.replace("you can", "you cannot")),
    ]
    assert_same_rows(
        scan_licences(make_corpus(spark, rows)),
        [(1, ["Apache-2.0"], False), (2, ["LGPL-2.1"], False), (3, [], False)],
    )


def test_read_catalogue_loads_only_txt_files(spark, tmp_path):
    # These licence terms are fictional.
    (tmp_path / "Kind 1.0+.txt").write_text("1. Be kind.\n\n2. Keep this licence.\n")
    (tmp_path / "index.json").write_text("Not a licence")
    rows = [
        (1, "(c) 2031 Example Ltd\nBE KIND; keep this license"),
        (2, "Not a licence"),
    ]
    assert_same_rows(
        scan_licences(make_corpus(spark, rows), read_catalogue(spark, str(tmp_path))),
        [(1, ["Kind 1.0+"], True), (2, [], False)],
    )


def test_matches_long_licence_by_digest(spark):
    # PyArrow's licence file begins with the Apache License. The modified version is fictional.
    licence_file = next(
        file for file in metadata.files("pyarrow") if file.name == "LICENSE.txt"
    )
    apache_text = "".join(
        licence_file.read_text().partition("END OF TERMS AND CONDITIONS")[:2]
    )
    rows = [(1, apache_text), (2, apache_text.replace("no-charge", "paid"))]
    assert_same_rows(
        scan_licences(make_corpus(spark, rows)),
        [(1, ["Apache-2.0"], True), (2, [], False)],
    )


def test_normalized_texts_match_precomputed_digests(spark):
    catalogue = read_catalogue(spark, str(files("roomtide.llm") / "licence_texts"))
    digests = dict(catalogue.select("licence", "digest").collect())
    assert digests["BSD-3-Clause"] == "d956531a171802808e2edd490063130b"
    assert digests["MIT"] == "81a61d35f6891e560d80c95e831624d3"
