import itertools
import random
import re
from pathlib import Path

import pytest

from tests.builders import collect_dicts
from tests.compare import run_sql
from tests.llm.texts import corpus, edge_case_corpus, edge_case_rows, random_prose
from tickloom.llm import jobs
from tickloom.llm.license_rules import LEGAL_WORDS, RULES, SENTENCE_PATTERNS, SYNONYMS
from tickloom.llm.licenses import filter_by_license, scan_licenses

# The copyright holders in these notices are fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Nobody In Particular\nAll rights reserved.\n\n"
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n"
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above\n   copyright notice in the documentation.\n"
BSD_ENDORSEMENT_CLAUSE = "3. Neither the name of Nobody may be used to endorse or promote products derived from this software.\n"
MIT = """/*
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
 */"""
LGPL_HEADER = """# This library is free software; you can redistribute it and/or modify it under the terms of the
# GNU Lesser General Public License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
# This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
# warranty of MERCHANTABILITY. See the GNU Lesser General Public License for more details."""

ANY_GPL = "GPL-1.0-or-later"

CASES = {
    "no version": (
        "This program is released under the GNU General Public License.",
        [ANY_GPL],
        "copyleft",
    ),
    "affero": (
        "Distributed under the terms of the GNU Affero General Public License.",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "version first": (
        "You can modify it under the terms of version 2 of the GNU General Public License as published by the FSF.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "covered": ("These files are covered by the GNU GPL.", [ANY_GPL], "copyleft"),
    "old version": (
        "This text is available under CC BY-NC 2.0.",
        ["CC-BY-NC-2.0"],
        "restricted",
    ),
    "terms without a version": (
        "Released under CC BY-NC-ND.",
        ["LicenseRef-CC-BY-NC-ND"],
        "restricted",
    ),
    "a name alone": ("Photo by Nobody. CC-BY-NC", [], "unknown"),
    "no grant": ("Drivers under 18 need a license.", [], "none"),
    "three clauses": (
        COPYRIGHT_NOTICE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        COPYRIGHT_NOTICE + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        [],
        "unknown",
    ),
    "block comment": (MIT, ["MIT"], "permissive"),
    "line comments": (
        LGPL_HEADER.replace("\n", "\r\n"),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "tag": (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "short name": ("Released under GPLv3", ["GPL-3.0-only"], "copyleft"),
    "spelt out": (
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Licence.",
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "strictest wins": (
        "Licensed under CC BY-SA 3.0. Some prose.\nReleased under the MIT License.",
        ["CC-BY-SA-3.0", "MIT"],
        "copyleft",
    ),
    "two in a tag": (
        "# SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only",
        ["Apache-2.0", "GPL-3.0-only"],
        "copyleft",
    ),
    "later versions of the second only": (
        "SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND LGPL-2.1-or-later",
        ["GPL-2.0-only", "MIT", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    "two in a sentence": (
        "Released under the MIT License and CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "one for each part": (
        "The code is under the MIT License, and the data under the terms of CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "a choice": (
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "second without a version": (
        "Released under the MIT License and/or the GPL.",
        ["MIT", ANY_GPL],
        "copyleft",
    ),
    "second unheard of": (
        "Released under the MIT License and the Teapot Public License.",
        ["MIT"],
        "unknown",
    ),
    "second for sale": (
        "Available under the GPL v3 or under a commercial licence.",
        ["GPL-3.0-only"],
        "unknown",
    ),
    "second tag unheard of": (
        "SPDX-License-Identifier: MIT AND Teapot-1.0",
        ["MIT"],
        "unknown",
    ),
    "no second": (
        "Released under the MIT License, and a copy of the license is attached.",
        ["MIT"],
        "permissive",
    ),
    "both denied": (
        "This is not licensed under the MIT License or the GPL v3.",
        [],
        "none",
    ),
    "one denied": (
        "It is not licensed under the MIT License but under the GPL v3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "reserved": (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "denied": ("This is not licensed under the MIT License.", [], "none"),
    "unheard of": ("Licensed under the Teapot Public License.", [], "unknown"),
    "other version": ("Licensed under the Apache License, Version 2.5.", [], "unknown"),
    "mere mention": ("A driving license was found at MIT.", [], "none"),
    "a name that is no licence": ("The site runs under Apache and BSD.", [], "none"),
    "at the very end": (
        random_prose(random.Random(1), 30_000) + "\nLicensed under Apache-2.0",
        ["Apache-2.0"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict[str, dict]:
    return dict(
        zip(
            CASES,
            collect_dicts(
                scan_licenses(corpus(spark, (case[0] for case in CASES.values()))),
                "doc_id",
            ),
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_classifies_license_notice(scanned, name):
    assert (scanned[name]["licenses"], scanned[name]["category"]) == CASES[name][1:]
    assert bool(scanned[name]["unmatched_ids"]) == (CASES[name][2] == "unknown")


def test_detects_full_system_license_texts(spark):
    expected = {
        "Apache-2.0": ("Apache-2.0", "permissive"),
        "Artistic": ("Artistic-1.0-Perl", "copyleft"),
        "BSD": ("BSD-3-Clause", "permissive"),
        "CC0-1.0": ("CC0-1.0", "public_domain"),
        **{name: (name, "copyleft") for name in ("MPL-1.1", "MPL-2.0")},
        **{
            name: (f"{name}-only", "copyleft")
            for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
        },
        **{
            name: (f"{name}.0-only", "copyleft")
            for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
        },
    }
    paths = [
        path
        for name in expected
        if (path := Path("/usr/share/common-licenses", name)).exists()
    ]
    if not paths:
        pytest.skip("this system ships no licence texts")
    rows = collect_dicts(
        scan_licenses(corpus(spark, (path.read_text() for path in paths))), "doc_id"
    )
    actual = [
        (*row["licenses"], row["category"], *row["unmatched_ids"]) for row in rows
    ]
    assert actual == [expected[path.name] for path in paths]


def matched_plainly(sentences: list[str]) -> list[str]:
    """Detect licenses with a naive scan over sentence pattern ids. Assumes at most one license per sentence."""
    pattern_ids = []
    for sentence in sentences:
        sentence = " ".join(re.findall(r"\w+(?:\.\d+)?", sentence.lower()))
        for pattern, replacement in SYNONYMS:
            sentence = re.sub(pattern, replacement.replace("$", "\\"), sentence)
        pattern_ids += [
            name
            for name, pattern in SENTENCE_PATTERNS.items()
            if re.search(pattern, sentence.strip())
        ][:1]
    items = [name for name, _ in itertools.groupby(pattern_ids)]
    for rule, start in itertools.product(RULES, range(len(items))):
        end = start
        for step in rule.sequence.split():
            if items[end : end + 1] == [step.rstrip("?")]:
                end += 1
            elif not step.endswith("?"):
                break
        else:
            items[start:end] = [rule]
    return list(
        dict.fromkeys(item.license for item in items if not isinstance(item, str))
    )


def test_matches_reference_on_shuffled_and_edited_notices(spark):
    rng = random.Random(2)
    notices = [
        [
            "All rights reserved.",
            BSD_GRANT,
            BSD_SOURCE_CLAUSE[3:],
            BSD_BINARY_CLAUSE[3:],
            BSD_ENDORSEMENT_CLAUSE[3:],
        ],
        MIT[3:-4].split("\n *\n"),
    ] * 3
    notices += [
        [CASES[name][0]]
        for name in (
            "no version",
            "version first",
            "old version",
            "no grant",
            "unheard of",
        )
    ]
    cases = []
    for _ in range(200):
        sentences = [
            sentence.strip()
            for notice in rng.sample(notices, 2)
            for sentence in notice
            if rng.random() < 0.9
        ]
        sentences.insert(rng.randint(0, len(sentences)), "Some other prose.")
        sentences.insert(
            rng.randrange(len(sentences)), sentences.pop(rng.randrange(len(sentences)))
        )
        edits = (
            str,
            str,
            str,
            str.upper,
            lambda text: text.replace(" the ", "\n the "),
            lambda text: text[9:],
        )
        cases.append([rng.choice(edits)(sentence) for sentence in sentences])
    actual = [
        row["licenses"]
        for row in collect_dicts(
            scan_licenses(corpus(spark, map("\n\n".join, cases))), "doc_id"
        )
    ]
    assert (
        actual == list(map(matched_plainly, cases))
        and len(set(map(tuple, actual))) > 15
    )


def test_rules_use_known_patterns_and_prefilter_covers_all_patterns():
    assert {step.rstrip("?") for rule in RULES for step in rule.sequence.split()} <= {
        *SENTENCE_PATTERNS,
        "...",
    }
    assert [
        name
        for name, pattern in SENTENCE_PATTERNS.items()
        if not any(word in pattern for word in LEGAL_WORDS)
    ] == []


def test_job_detects_expected_licenses_in_sample_data(full_spark, data_dir):
    license_ids = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)[
        "text"
    ].to_pylist()
    actual = [
        set(row["licenses"])
        for row in collect_dicts(jobs.document_licenses(full_spark, data_dir), "doc_id")
    ]
    assert any(actual) and actual == [
        {name for notice, name in license_ids.items() if notice in text}
        for text in texts
    ]


def test_edge_case_rows_have_no_license_and_pass_filter(spark):
    docs = edge_case_corpus(spark)
    assert [
        (row["licenses"], row["category"]) for row in collect_dicts(scan_licenses(docs))
    ] == [([], "none")] * 12
    filtered_df = filter_by_license(
        docs.unionByName(
            corpus(spark, [MIT, LGPL_HEADER, COPYRIGHT_NOTICE]),
            allowMissingColumns=True,
        )
    )
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(edge_case_rows()) + 1
    )
    assert filter_by_license(docs.limit(0)).collect() == []
