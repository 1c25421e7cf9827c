import re

import pyarrow.parquet as pq

from metricloom.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from metricloom.llm.licenses import scan_licenses
from metricloom.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS

RESERVED = "LicenseRef-All-Rights-Reserved"
# The copyright holder in these notices is fictional.
BSD = [
    " * Copyright (c) 2020 Example Org.\n * All rights reserved.\n *\n",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    " that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice in the documentation.\n",
    " * 3. Neither the name of Example Org nor the names of its contributors may be used to endorse or\n"
    " *    promote products derived from this software without specific prior written permission.\n",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software, to deal in it,"
    " subject to the following conditions:\n# The above copyright notice and this permission notice shall be\n"
    "# included in all copies or substantial portions of the Software.\n"
)
NOTICES = {
    "".join(BSD): (["BSD-3-Clause"], "permissive"),
    "".join(BSD[:4]): (["BSD-2-Clause"], "permissive"),
    "".join([BSD[1], BSD[3], BSD[2]]): (["LicenseRef-Unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
    "SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1"], "copyleft"),
    "RELEASED UNDER THE GPLv2": (["GPL-2.0"], "copyleft"),
    "You can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Released under the MIT License\nLicensed under CC BY-NC 4.0": (
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "Released under the MIT License. Photos: all rights reserved.": (
        ["MIT", RESERVED],
        "proprietary",
    ),
    "Licensed under the Example Org Terms.": (["LicenseRef-Unknown"], "unknown"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "The MIT License and the GNU General Public License are popular.": ([], "none"),
    "All rights reserved. " * 5000: ([RESERVED], "proprietary"),
}


def test_detects_licenses_by_ordered_sentence_patterns(documents):
    cases = NOTICES | dict.fromkeys(EDGE_CASE_TEXTS, ([], "none"))
    actual = sorted(scan_licenses(documents(*enumerate(cases))).collect())
    assert [row[1:3] for row in actual] == list(cases.values())
    assert actual[1].sentence_ids == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_handles_duplicate_null_ids_and_empty_input(documents):
    assert (
        scan_licenses(documents(*[(None, MIT)] * 2)).select("licenses").collect()
        == [(["MIT"],)] * 2
    )
    assert scan_licenses(documents()).collect() == []


def test_rules_use_only_known_sentences_and_categories():
    assert all(
        set(rule.sentences.split()) <= SENTENCE_PATTERNS.keys()
        and rule.category in CATEGORIES
        for rule in RULES
    )


def test_scans_corpus_without_shuffle_or_python_udfs(spark, corpus, capsys):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": RESERVED,
    }
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: " ".join(
            name for notice, name in license_by_notice.items() if notice in doc["text"]
        )
        for doc in docs
    }
    scanned = document_licenses(spark, corpus)
    assert set(license_by_notice.values()) < set(expected.values())
    assert dict(scanned.select("doc_id", "licenses").collect()) == expected
    scanned.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
