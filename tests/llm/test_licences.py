"""Tests for licence detection based on sentence order. All licence notices are synthetic."""

from collections import Counter

from shelfmark.llm.licences import with_licences
from shelfmark.llm.queries import licence_findings
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    read_stored_rows,
    make_texts_df,
    collect_row_counts,
)
from tests.support import collect_by_key

BSD_PERMISSION = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. Our name may not be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
AS_IS_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS".'

CASES = [
    (
        BSD_PERMISSION + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PERMISSION + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        (BSD_PERMISSION + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE) * 2
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-2-Clause", "BSD-3-Clause"],
        "permissive",
    ),
    (BSD_PERMISSION + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unrecognised"),
    (
        BSD_PERMISSION
        + BSD_SOURCE_CLAUSE
        + "Far. Too. Much. Between. "
        + BSD_BINARY_CLAUSE,
        [],
        "unrecognised",
    ),
    (MIT_PERMISSION + MIT_NOTICE + AS_IS_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_PERMISSION + AS_IS_DISCLAIMER, ["MIT-0"], "permissive"),
    (
        "All rights reserved. LICENCED UNDER the\nMIT Licence",
        ["All-Rights-Reserved", "MIT"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"], "copyleft"),
    (
        "Distributed under the GNU Lesser General Public License v2.1.",
        ["LGPL-2.1"],
        "copyleft",
    ),
    ("Released under the GPL.", ["GPL"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Text is available under CC BY-SA. Art is offered under CC BY-NC-ND.",
        ["CC-BY-NC-ND", "CC-BY-SA"],
        "restricted",
    ),
    ("This work is in the public domain.", ["Public-Domain"], "public_domain"),
    (
        "This is not licensed under the MIT License. The GPL is popular, as was covered at MIT.",
        [],
        "none",
    ),
    (
        generate_text(1, 30_000) + "Licensed under the Apache License, Version 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
]


def test_detects_licences_and_categories(spark):
    rows_by_id = collect_by_key(
        with_licences(make_texts_df(spark, enumerate(text for text, _, _ in CASES))),
        "doc_id",
    )
    for doc_id, (_, licences, category) in enumerate(CASES):
        assert (
            rows_by_id[doc_id]["licences"],
            rows_by_id[doc_id]["licence_category"],
        ) == (licences, category), doc_id
    assert rows_by_id[3]["licence_sentences"] == [
        "bsd-permission",
        "bsd-binary",
        "bsd-source",
    ]


def test_edge_cases_have_no_licence(spark):
    actual = collect_row_counts(
        with_licences(make_texts_df(spark, make_edge_case_texts())),
        "doc_id",
        "licence_category",
    )
    assert actual == Counter((doc_id, "none") for doc_id, _ in make_edge_case_texts())


def test_job_detects_all_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    rows_by_id = collect_by_key(licence_findings(spark, sample_dir), "doc_id")
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        assert rows_by_id[doc_id]["licences"] == [
            name for name, notice in notices.items() if notice in text
        ]
