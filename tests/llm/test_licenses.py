"""Tests for license detection. License wording is real; copyright holders and documents are synthetic."""

from econpulse.llm.licenses import scan_licenses
from econpulse.llm.reports import license_scan
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, prose, stored_rows

MIT = """# Copyright (c) 2020 Example Inc. All rights reserved.
#
# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software.
"""
BSD = """© 2019 Example. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
{}2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of the holder nor the names of its contributors may be
used to endorse or promote products derived from this software without permission."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 2 of the License, or
(at your option) any later version."""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms
of the GNU Free Documentation License, Version 1.3 or any later version."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to:
1. The origin of this software must not be misrepresented."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{}."""
PSF = """PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2

This agreement is between two parties. The notice "All Rights Reserved" is retained."""
COPYRIGHT_NOTICES = (
    "Copyright 2008 One. All rights reserved.\n\n© 2011 Two.\n\n© 2012 Three.\n\n"
)

CASES = [
    (
        "   Apache License\n  Version 2.0, January 2004\n\nTERMS",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        ["LGPL-3.0"],
        "copyleft",
    ),
    ("Eclipse Public License - v 2.0\n\n1. DEFINITIONS", ["EPL-2.0"], "copyleft"),
    ("Eclipse Public License 2.0 came out in 2017.", [], "none"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("Released under the LGPL 2.1", ["LGPL-2.1"], "copyleft"),
    (GFDL, ["GFDL-1.3-or-later"], "copyleft"),
    (ZLIB, ["Zlib"], "permissive"),
    (
        ISC.format(", provided that this notice appears in all copies"),
        ["ISC"],
        "permissive",
    ),
    (ISC.format(""), ["0BSD"], "permissive"),
    (PSF, ["PSF-2.0"], "permissive"),
    (
        COPYRIGHT_NOTICES * 2000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (COPYRIGHT_NOTICES * 2, ["All-Rights-Reserved"], "proprietary"),
    (MIT, ["MIT"], "permissive"),
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (BSD.format("") + NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD.format("You must also pay us every year.\n"),
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (MPL, ["MPL-2.0"], "copyleft"),
    (
        "Copyright 2021 Example\nSPDX-License-Identifier: Apache-2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    ("RELEASED UNDER THE LGPLv3", ["LGPL-3.0"], "copyleft"),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Licenced under the MIT licence. Images are licensed under CC BY-NC-ND 3.0.",
        ["MIT", "CC-BY-NC-ND-3.0"],
        "restricted",
    ),
    ("This map is in the public domain.", ["Public-Domain"], "public_domain"),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "permissive"),
    ("Published under MIT Press licence terms.", [], "none"),
    (NON_ENDORSEMENT_CLAUSE, [], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("We discussed the MIT License and a driving licence under a tree.", [], "none"),
    (f"{prose(200_000, 1)}\nReleased under the MIT License.", ["MIT"], "permissive"),
]

SAMPLE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_detects_licenses_from_sentence_sequences(frame):
    scanned_df = scan_licenses(
        frame(DOCS_SCHEMA, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert (
        collect_sorted_rows(scanned_df, "doc_id", "licenses", "license_category")
        == expected
    )


def test_edge_case_docs_have_no_licenses(frame):
    actual = collect_sorted_rows(
        scan_licenses(frame(DOCS_SCHEMA, EDGE_CASE_DOCS)),
        "licenses",
        "license_category",
        "license_sentences",
    )
    assert actual == [([], "none", [])] * len(EDGE_CASE_DOCS)


def test_report_detects_license_lines_and_ignores_plain_prose(spark, sample_folder):
    licenses_by_doc = dict(
        collect_sorted_rows(license_scan(spark, sample_folder), "doc_id", "licenses")
    )
    for doc_id, text in stored_rows(sample_folder, "documents", "doc_id", "text"):
        assert {name for line, name in SAMPLE_LINES.items() if line in text} <= set(
            licenses_by_doc[doc_id]
        )
        assert (
            not licenses_by_doc[doc_id]
            or "licen" in text.lower()
            or "rights" in text.lower()
        )
    assert {name for names in licenses_by_doc.values() for name in names} >= set(
        SAMPLE_LINES.values()
    )
