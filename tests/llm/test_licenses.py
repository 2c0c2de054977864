"""Tests for license notices, SPDX tags and expressions. The notices here are test data and grant no license."""

import random
import time

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm.license_expressions import FAMILIES, Restriction, evaluate
from tideway.llm.licenses import scan_licenses


@pytest.mark.parametrize(
    ("expression", "restriction", "families"),
    [
        ("mit", Restriction.PERMISSIVE, {"mit"}),
        (
            "mit or gpl-3.0+ and cc-by-nc-4.0",
            Restriction.PERMISSIVE,
            {"mit", "gpl", "cc-by-nc"},
        ),
        (
            "(mit or gpl-3.0+) and cc-by-nc-4.0",
            Restriction.LIMITED_USE,
            {"mit", "gpl", "cc-by-nc"},
        ),
        (
            "cc0-1.0 and gpl-2.0-or-later with classpath-exception-2.0",
            Restriction.WEAK_COPYLEFT,
            {"cc0", "gpl"},
        ),
        ("mitten and apache-2.0", Restriction.UNKNOWN, {"other", "apache"}),
        pytest.param(
            "(" * 5000 + "isc" + ")" * 5000, Restriction.PERMISSIVE, {"isc"}, id="deep"
        ),
    ],
)
def test_evaluates_expression_and_ignores_trailing_text(
    expression, restriction, families
):
    for suffix in ("", " */", "-->", ". and so on", "\nor mit", " applies here", ")"):
        assert evaluate(expression + suffix) == (restriction, families, len(expression))


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "or mit",
        "mit and",
        "(mit",
        "()",
        "mit or or isc",
        "(mit or isc) with x",
        "a with b with c",
    ],
)
def test_malformed_expression_returns_none(expression):
    assert evaluate(expression) is None


def test_findings_include_word_indices_and_spans(spark):
    text = "Voilà: CC BY-NC 4.0\n/* SPDX-License-Identifier: (MIT OR GPL-2.0) */ submit license, mit\n  LICENSE"
    row = scan_licenses(documents(spark, [text])).first()
    assert [
        (finding.word, text[finding.start : finding.end], finding.labels)
        for finding in row.findings
    ] == [
        (1, "CC BY", ["cc-by"]),
        (1, "CC BY-NC", ["cc-by-nc"]),
        (6, "SPDX-License-Identifier: (MIT OR GPL-2.0)", ["gpl", "mit"]),
        (16, "mit\n  LICENSE", ["mit"]),
    ]
    assert row.labels == ["cc-by", "cc-by-nc", "gpl", "mit"]
    assert (row.n_words, row.restriction, row.score) == (18, "limited_use", 1)


def test_detects_license_conditions_in_spelling_variants_and_urls(spark):
    expected = {
        "Creative Commons Attribution 4.0": "permissive",
        "Creative Commons Attribution-Share Alike 3.0": "copyleft",
        "Creative Commons Attribution-Non-Commercial-Share Alike": "limited_use",
        "CC Attribution-NoDerivs": "limited_use",
        "creativecommons.org/licenses/by-nc-sa/4.0/": "limited_use",
        "creativecommons.org/publicdomain/zero/1.0/": "public_domain",
        "www.gnu.org/licenses/lgpl-3.0.html": "weak_copyleft",
        "for non-commercial use, share alike": None,
    }
    assert (
        dict(
            collect_sorted_tuples(
                scan_licenses(documents(spark, list(expected))), "text", "restriction"
            )
        )
        == expected
    )


def test_random_expressions_match_syntax_tree_evaluation():
    rng = random.Random(0)

    def generate_expression(
        depth: int, parent_operator: str
    ) -> tuple[str, Restriction]:
        if not depth or rng.random() < 0.2:
            return f"{(family := rng.choice(list(FAMILIES)))}-1.0", FAMILIES[family]
        operator, combine = rng.choice([("or", min), ("and", max)])
        (left, left_restriction), (right, right_restriction) = generate_expression(
            depth - 1, operator
        ), generate_expression(depth - 1, operator)
        text = f"{left} {operator} {right}"
        return (
            f"({text})"
            if (parent_operator, operator) == ("and", "or") or rng.random() < 0.2
            else text
        ), combine(left_restriction, right_restriction)

    for text, restriction in (generate_expression(4, "or") for _ in range(500)):
        assert evaluate(text)[0] == restriction


def test_detects_copyleft_despite_trailing_text_quotes_or_truncation(spark):
    expected = {
        "SPDX-License-Identifier: GPL-3.0 with no warranty": (["gpl"], "copyleft"),
        "SPDX-License-Identifier: AGPL-3.0 with modifications": (["agpl"], "copyleft"),
        '{"SPDX-License-Identifier": "GPL-3.0"}': (["gpl"], "copyleft"),
        "SPDX-License-Identifier: (GPL-3.0 OR": (["gpl", "other"], "unknown"),
    }
    scanned_rows = scan_licenses(documents(spark, list(expected))).collect()
    assert {row.text: (row.labels, row.restriction) for row in scanned_rows} == expected


def test_scans_megabyte_of_chained_tags_within_time_limit(spark):
    start = time.monotonic()
    scanned_df = scan_licenses(
        documents(spark, ["SPDX-License-Identifier:MIT OR " * 35_000])
    )
    assert collect_sorted_tuples(scanned_df.selectExpr("size(findings)", "labels")) == [
        (35_000, ["mit", "other"])
    ]
    assert time.monotonic() - start < 60


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "All rights reserved."),
        (2, "All rights reserved."),
        (3, f"All rights reserved. {prose(3, 400_000)} Apache License"),
        (4, "SPDX-License-Identifier: MIT AND"),
        (None, "émit license, mit licenses"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "labels")
    )
    assert set(CONFLICTING_COLUMNS) < set(scanned_df.columns)
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "n_words", "labels", "restriction", "score"
    ) == [
        (0, 0, [], None, 0),
        (1, 0, [], None, 0),
        *[(2, 3, ["all-rights-reserved"], "reserved", 0.8)] * 2,
        (
            3,
            400_005,
            ["all-rights-reserved", "apache"],
            "permissive",
            pytest.approx(0.96),
        ),
        (4, 5, ["mit", "other"], "unknown", 0.8),
        (None, 4, [], None, 0),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
