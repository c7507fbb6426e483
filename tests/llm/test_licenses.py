"""Test license detection on standard notice wordings. Copyright holders are fictional."""

from __future__ import annotations

from collections import Counter

from slotledger.llm.license_rules import (
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
)
from slotledger.llm.licenses import scan_licenses
from slotledger.llm.queries import license_findings, read_documents
from tests.builders import index_by_key
from tests.llm.texts import LONG_TEXT

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

BSD_GRANT = """Copyright (c) 2020 Example Works. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above\n *  notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Works nor those of its contributors may be used to
 *    endorse or promote products derived from this software without prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it without restriction.
#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2 of
the License, or (at your option) any later version."""

ONE_LINE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_detects_licenses_and_categories(corpus):
    expected = {
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
        BSD_GRANT
        + BSD_BINARY_CLAUSE
        + BSD_SOURCE_CLAUSE: ([ALL_RIGHTS_RESERVED], "reserved"),
        BSD_SOURCE_CLAUSE: ([], "unknown"),
        MIT: (["MIT"], "permissive"),
        GPL_NOTICE: (["GPL-2.0-or-later"], "copyleft"),
        MIT + "\n" + GPL_NOTICE + "\n" + MIT: (["MIT", "GPL-2.0-or-later"], "copyleft"),
        "DISTRIBUTED UNDER THE LGPLv3 LICENCE": (["LGPL-3.0-only"], "copyleft"),
        "It is subject to the Mozilla Public\nLicense, v. 2.0.": (
            ["MPL-2.0"],
            "copyleft",
        ),
        "// SPDX-License-Identifier: MIT OR Apache-2.0": (
            ["MIT", "Apache-2.0"],
            "permissive",
        ),
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License": (
            ["CC-BY-SA-3.0"],
            "copyleft",
        ),
        "This text is in the public domain.": (
            ["LicenseRef-Public-Domain"],
            "public_domain",
        ),
        "This file is not licensed under the MIT License.": ([], "unknown"),
        "Licensed under the Example Works Community License.": ([], "unknown"),
        "She studied at MIT and got her driving license.": ([], "none"),
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0": (["CC-BY-NC-4.0"], "restricted"),
    }
    actual = index_by_key(
        scan_licenses(corpus(list(expected))), "doc_id", "licenses", "terms"
    )
    assert actual == dict(enumerate(expected.values()))


def test_sentences_are_identified_in_order(corpus):
    text = f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}Some prose. {BSD_BINARY_CLAUSE}See the license terms."
    expected = ["reserved", "bsd_grant", "bsd_source", "bsd_binary", "unknown"]
    assert scan_licenses(corpus([text])).first().sentence_ids == expected


def test_full_table_matches_substring_search(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    actual = index_by_key(license_findings(spark, data_dir), "doc_id", "licenses")
    for row in read_documents(spark, data_dir).collect():
        expected = {
            name for notice, name in ONE_LINE_NOTICES.items() if notice in row.text
        }
        assert set(actual[row.doc_id]) == expected
    assert {name for names in actual.values() for name in names} == set(
        ONE_LINE_NOTICES.values()
    )


def test_rules_use_exactly_the_defined_sentences_and_categories():
    sentence_ids = {
        name.rstrip("?") for rule in LICENSE_RULES for name in rule.sentences.split()
    }
    assert sentence_ids == set(SENTENCE_PATTERNS) and {
        rule.terms for rule in LICENSE_RULES
    } == set(LICENSE_CATEGORIES)


def test_handles_edge_case_rows(odd):
    actual = Counter(scan_licenses(odd).select("doc_id", "terms").collect())
    assert actual == Counter((row.doc_id, "none") for row in odd.collect())
