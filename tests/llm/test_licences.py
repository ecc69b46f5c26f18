"""Test licence detection on real-world notice formats. The copyright holders named here are fictional."""

import pytest

from civitome.llm.licence_catalogue import STANDARD_CATALOGUE
from civitome.llm.licences import scan_licences
from civitome.llm.queries import licence_report
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import get_physical_plan

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
ONE_LINERS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}
BSD = """/*
 * Copyright (c) 1999 Example Widgets, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 2.1 of the License, or
# (at your option) any later version."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '

CASES = [
    (None, [], None),
    ("", [], None),
    ("She renewed her driving licence. The MIT campus is open.", [], None),
    ("This is not licensed under the MIT License.", [], None),
    (BSD, ["BSD-2-Clause", ALL_RIGHTS_RESERVED], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause", ALL_RIGHTS_RESERVED], "permissive"),
    (ENDORSEMENT + BSD, ["BSD-2-Clause", ALL_RIGHTS_RESERVED], "permissive"),
    (GNU, ["LGPL-2.1-or-later"], "weak-copyleft"),
    (MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_CONDITION + MIT_GRANT, [], None),
    (
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike Licence 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Author: Someone\nLicense: GPLv2", ["GPL-2.0-only"], "copyleft"),
    ("// SPDX-License-Identifier: Apache-2.0\nint main;", ["Apache-2.0"], "permissive"),
    (
        "SPDX-License-Identifier: (MIT OR Custom-1.0)",
        ["(MIT OR Custom-1.0)"],
        "unknown",
    ),
    (
        "© 2020 Acme. All rights reserved. Unauthorized use is prohibited.",
        ["LicenseRef-Proprietary"],
        "proprietary",
    ),
    ("ALL RIGHTS RESERVED", [ALL_RIGHTS_RESERVED], "reserved"),
    (
        "Words. " * 50_000 + " ".join(ONE_LINERS),
        sorted(ONE_LINERS.values()),
        "non-commercial",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)])
    return {row.doc_id: row for row in scan_licences(docs).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licences_and_strictest_terms(scanned, case):
    assert (scanned[case].licences, scanned[case].terms) == CASES[case][1:]


def test_report_detects_notices_without_shuffle(spark, corpus):
    report = licence_report(spark, corpus.dir)
    assert "Exchange" not in get_physical_plan(report)
    assert {row.doc_id: row.licences for row in report.collect()} == {
        doc_id: sorted(licence for line, licence in ONE_LINERS.items() if line in text)
        for doc_id, text in corpus.texts().items()
    }


def test_spans_use_code_point_offsets_for_duplicate_rows_with_null_id(spark):
    text = "Déjà 😀 vu.\n\n  Released under the MIT License.  No warranty for you. All rights reserved.\n"
    result_df = scan_licences(
        with_clashing_columns(documents(spark, [(None, text)] * 2), "terms")
    )
    assert_clashing_columns_kept(result_df)
    first, second = result_df.select("sentence_ids", "notices").collect()
    assert first == second and first.sentence_ids == [
        "grant:MIT",
        "unknown",
        "rights-reserved",
    ]
    assert [text[notice.start : notice.end] for notice in first.notices] == list(
        ONE_LINERS
    )[3:]


def test_rules_reference_only_known_sentences():
    assert {
        name for rule in STANDARD_CATALOGUE.rules for name in rule.sentences
    } <= STANDARD_CATALOGUE.sentences.keys()
