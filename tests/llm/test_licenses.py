"""Test that license detection tolerates formatting changes but rejects modified terms."""

from __future__ import annotations

import textwrap
from itertools import product

from daybook.llm.corpus import read_table
from daybook.llm.license_texts import FULL_TEXTS
from daybook.llm.licenses import scan_licenses
from daybook.llm.queries import document_licenses
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    table,
    values,
    with_clashing_columns,
)


def detect_license_names(spark, texts):
    matches = values(scan_licenses(make_documents(spark, texts)), "licenses")
    return [sorted({match.license for match in doc_matches}) for doc_matches in matches]


def rewrap_text(text: str, width: int, prefix: str) -> str:
    lines = (
        line
        for paragraph in text.split("\n\n")
        for line in [*textwrap.wrap(paragraph, width), ""]
    )
    return "\n".join(prefix + line for line in lines)


def test_ignores_formatting_differences(spark):
    # The copyright holders are fictional.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    variants = [
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2021 Jo Doe\n\n{mit}"),
        ("MIT", mit.upper().replace("SUBLICENSE", "sub-licence").replace('"', "“")),
        ("MIT", f"{rewrap_text(mit, 31, '# ')}\nprint('code')"),
        (
            "BSD-3-Clause",
            "© Example Ltd\r\n" + bsd.replace("holder", "owner").replace("1.", "*"),
        ),
        (
            "Apache-2.0",
            rewrap_text(FULL_TEXTS["Apache-2.0"].replace("http", "https"), 70, " * "),
        ),
        *FULL_TEXTS.items(),
    ]
    assert detect_license_names(spark, [text for _, text in variants]) == [
        [name] for name, _ in variants
    ]


def test_detects_licenses_at_any_wrap_width(spark):
    names, widths = zip(*product(FULL_TEXTS, range(30, 101)))
    texts = [
        rewrap_text(FULL_TEXTS[name], width, "") for name, width in zip(names, widths)
    ]
    assert detect_license_names(spark, texts) == [[name] for name in names]


def test_ignores_modified_truncated_or_negated_licenses(spark):
    mit = FULL_TEXTS["MIT"]
    texts = [
        mit.replace("free of charge", "for a fee"),
        mit[:400],
        "Not released under the MIT License.",
    ]
    assert detect_license_names(spark, texts) == [[], [], []]


def test_reports_notice_line_numbers_in_long_text(spark):
    lines = [
        *(generate_text(10, n) for n in range(5000)),
        "// SPDX-License-Identifier: GPL-2.0-only",
        "end",
    ]
    matches = values(
        scan_licenses(make_documents(spark, ["\n".join(lines)])), "licenses"
    )
    assert matches == [[(5001, 5001, "GPL-2.0-only")]]


def test_detects_full_licenses_embedded_in_document(spark):
    lines, expected = [generate_text(20, "intro")], []
    for width, (name, text) in enumerate(FULL_TEXTS.items(), 60):
        wrapped = (
            rewrap_text(text.replace("icense", "icence"), width, "")
            .rstrip()
            .split("\n")
        )
        expected.append((len(lines) + 1, len(lines) + len(wrapped), name))
        lines += [*wrapped, generate_text(20, name)]
    assert values(
        scan_licenses(make_documents(spark, ["\n".join(lines)])), "licenses"
    ) == [expected]


def test_embedded_license_with_title_matches_once_unless_modified(spark):
    with_title = f"MIT License\n\n{FULL_TEXTS['MIT'].strip()}"
    texts = [
        f"Usage\n{variant}\nThanks"
        for variant in (with_title, with_title.replace("merge, ", ""))
    ]
    matches = values(scan_licenses(make_documents(spark, texts)), "licenses")
    assert matches == [[(2, 2 + with_title.count("\n"), "MIT")], []]


def test_custom_catalog_with_edge_case_rows_and_column_name_collisions(
    spark, as_if_large
):
    catalog_rows = [
        ("A", "Use it."),
        ("A", "use it"),
        ("B", "USE IT"),
        ("C", ""),
        ("D", None),
        (None, "x"),
    ]
    catalog_df = table(spark, catalog_rows, "license string, text string")
    rows = [
        (1, "Use it!"),
        (1, "Use it!"),
        (1, "x"),
        (None, "use it"),
        (2, None),
        (3, ""),
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(make_documents(spark, rows)), catalog_df
    )
    names_df = scanned_df.selectExpr(
        "doc_id", "array_join(licenses.license, '') AS names"
    )
    expected = {(1, "AB"): 2, (1, ""): 1, (None, "AB"): 1, (2, ""): 1, (3, ""): 1}
    assert to_multiset(names_df, "doc_id", "names") == expected
    assert detect_license_names(spark, []) == []


def test_document_licenses_on_sample_corpus(spark, medium_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    texts = values(read_table(spark, medium_dir, "documents"), "text")
    expected = [
        [name for name in notices if notices[name] in text.split("\n")]
        for text in texts
    ]
    assert values(document_licenses(spark, medium_dir), "license_ids") == expected


def test_detects_license_terms_on_copyright_line(spark):
    copyright_line = "// Copyright (c) 2020 Example Inc."
    expected_by_terms = {
        "Licensed under the MIT License.": ["MIT"],
        "All rights reserved. SPDX-License-Identifier: ISC": ["ISC"],
        " ".join(FULL_TEXTS["BSD-3-Clause"].split()): ["BSD-3-Clause"],
        "Licensed under terms of its own.": [],
        "Not licensed under the MIT License.": [],
    }
    scanned_df = scan_licenses(
        make_documents(
            spark, [f"{copyright_line} {text}" for text in expected_by_terms]
        )
    )
    assert values(scanned_df, "licenses.license") == list(expected_by_terms.values())
