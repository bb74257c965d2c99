"""Tests for license detection. All copyright holders are fictitious."""

from __future__ import annotations

import textwrap
from hashlib import sha256

from table_publish.llm.known_licenses import MIT, LICENSE_TEXTS, read_long_license_texts
from table_publish.llm.licenses import common_licenses, license_digests, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_document_rows,
    generate_text,
)
from tests.support import bag, create_df

BSD = LICENSE_TEXTS["BSD-3-Clause"]

RESPELLED_MIT = (
    MIT.replace("sublicense", "sub-licence").replace(" and ", " & ").replace('"', "”")
)
BSD_OWNER_VARIANT = (
    f"Copyright Example Ltd\nAll rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}"
)
NOTICES = "Licensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: MIT"

CASES = [
    (MIT, ["MIT"], True),
    (f"The MIT License (MIT)\n\nCopyright (c) 2031 Ann Example\n{MIT}", ["MIT"], True),
    (
        "/* © Example Ltd\r\n" + MIT.upper().replace("\n", "\r\n * ") + "*/",
        ["MIT"],
        True,
    ),
    (RESPELLED_MIT, ["MIT"], True),
    (BSD_OWNER_VARIANT, ["BSD-3-Clause"], True),
    (BSD.replace("1. ", "  * ").replace("2. ", "(b) "), ["BSD-3-Clause"], True),
    (MIT.replace("without restriction", "with restriction"), [], False),
    (MIT + "The Software shall be used for Good.", [], False),
    (f"{generate_text(1, 50)}\n{NOTICES}", ["CC-BY-NC-4.0", "MIT"], False),
    (
        f"{generate_text(2, 50)}\n{LICENSE_TEXTS['MPL-2.0']}\n{generate_text(3, 9)}",
        ["MPL-2.0"],
        False,
    ),
    ("This is not released under the MIT License.", [], False),
    ("Copyright 2031 Example Ltd", [], False),
]


def test_detects_license_variants_but_not_modified_terms(spark):
    actual = scan_licenses(
        create_corpus_df(spark, make_document_rows([case[0] for case in CASES]))
    ).orderBy("doc_id")
    assert [row[1:3] for row in actual.collect()] == [case[1:] for case in CASES]


def wrap_paragraphs(text: str, width: int) -> str:
    return "\n".join(
        textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
    )


def test_detects_licenses_regardless_of_line_wrapping(spark):
    cases = [
        (name, wrap_paragraphs(LICENSE_TEXTS[name], width))
        for name in LICENSE_TEXTS
        for width in range(40, 100)
    ]
    actual = scan_licenses(
        create_corpus_df(spark, make_document_rows([text for _, text in cases]))
    ).orderBy("doc_id")
    assert [row.licenses for row in actual.collect()] == [[name] for name, _ in cases]


def test_detects_long_licenses_by_full_text(spark):
    texts = read_long_license_texts()
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    } <= texts.keys()
    cases = [(text, [name], True) for name, text in texts.items()]
    cases += [
        (f"{generate_text(1, 9)}\n\n{text}\n\n{generate_text(2, 9)}", ids, False)
        for text, ids, _ in cases
    ]
    cases += [(texts["Apache-2.0"].partition("APPENDIX: How")[0], ["Apache-2.0"], True)]
    actual = scan_licenses(
        create_corpus_df(spark, make_document_rows([case[0] for case in cases]))
    ).orderBy("doc_id")
    assert [row[1:3] for row in actual.collect()] == [case[1:] for case in cases]


def test_detects_embedded_multi_paragraph_licenses(spark):
    apache = LICENSE_TEXTS["Apache-2.0"]
    gpl = LICENSE_TEXTS["GPL-3.0-or-later"]
    cases = [
        (apache.replace("\n", "\n# "), ["Apache-2.0"]),
        (f"{generate_text(1, 30)}\n\n\n{gpl}\n{MIT}", ["GPL-3.0-or-later", "MIT"]),
        (
            BSD.replace("Redistribution and", "Re-\n\ndistribution\n\nand"),
            ["BSD-3-Clause"],
        ),
        (apache.replace("may not use", "may now use"), []),
    ]
    texts = [f"{text}\n\n{generate_text(2, 30)}" for text, _ in cases]
    actual = scan_licenses(create_corpus_df(spark, make_document_rows(texts))).orderBy(
        "doc_id"
    )
    assert [row[1:3] for row in actual.collect()] == [(ids, False) for _, ids in cases]


def test_each_digest_maps_to_one_license(spark):
    assert (
        license_digests(common_licenses(spark))
        .filter("size(license_ids) != 1")
        .isEmpty()
    )


def test_handles_custom_licenses_and_edge_case_rows(spark):
    license_rows = [("A", "one!"), ("B", "ONE"), ("B", "one"), ("C", "?"), ("D", None)]
    custom_licenses = create_df(spark, license_rows, "license_id string, text string")
    actual = scan_licenses(
        create_corpus_df(spark, EDGE_CASE_ROWS), custom_licenses
    ).collect()
    expected = [
        (doc_id, ["A", "B"] if text == "One" else [])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert bag(row[:2] for row in actual) == bag(expected)
    digests = {row.doc_id: row.canonical_sha256 for row in actual}
    assert (digests[-5], digests[-2]) == (
        sha256(b"").hexdigest(),
        sha256(b"one").hexdigest(),
    )
