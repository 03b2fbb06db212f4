"""Test license scanning against brute-force search and hand-evaluated SPDX expressions. Notices are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from cupel.llm.licenses import PHRASES, evaluate_expression, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def collect_license_findings(spark, texts):
    return (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def test_finds_every_notice_at_the_correct_word_offset(spark):
    rng = Random(0)
    parts = [
        *PHRASES,
        "CC",
        "BY",
        "MIT_License",
        "submit license",
        "apache licensed",
        "émit license",
        "ſ",
    ]
    separators = [" ", "-", ",\n", ""]
    texts = [
        "".join(part + rng.choice(separators) for part in rng.choices(parts, k=9))
        for _ in range(99)
    ]
    for row in collect_license_findings(
        spark, [*texts, *EDGE_CASE_TEXTS, "word " * 300_000 + "cc by"]
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row.text or "").encode().lower().decode(),
        )
        offsets = [offset for offset, word in enumerate(words) if word != "word"]
        expected = [
            (offset, phrase, name)
            for offset in offsets
            for phrase, name in PHRASES.items()
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (row.n_words, row.notices) == (len(words), sorted(expected))
        assert row.licenses == sorted({name for *_, name in expected})


@pytest.mark.parametrize(
    ("expression", "licenses", "restriction"),
    [
        ("MIT", {"mit"}, 0.2),
        ("GPL-2.0-or-later OR MIT", {"gpl", "mit"}, 0.2),
        ("MIT OR Apache-2.0 AND AGPL-3.0", {"mit", "apache", "agpl"}, 0.2),
        ("(MIT OR Apache-2.0) AND AGPL-3.0", {"mit", "apache", "agpl"}, 0.8),
        ("MIT AND GPL-2.0+ WITH Classpath-exception-2.0", {"mit", "gpl"}, 0.5),
        ("((CC-BY-NC-SA-4.0)) then a remark", {"cc-by-nc"}, 0.9),
        ("LicenseRef-Own or BSD-3-Clause", {"unknown", "bsd"}, 0.2),
    ],
)
def test_expressions_respect_precedence_and_parentheses(
    expression, licenses, restriction
):
    terms = evaluate_expression(expression)
    assert (terms.licenses, terms.restriction) == (licenses, restriction)


@pytest.mark.parametrize(
    "expression", ["", "MIT AND", "OR MIT", "(MIT", "()", "MIT AND (GPL-2.0 OR )"]
)
def test_malformed_expressions_return_none(expression):
    assert evaluate_expression(expression) is None


def test_spdx_tag_is_scored_by_expression_and_other_notices_still_apply(spark):
    tag = "/* SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT */"
    actual = collect_license_findings(
        spark,
        [tag, f"{tag}\nAll rights reserved.", "SPDX-License-Identifier:\nMIT", None],
    )
    assert [(",".join(row.licenses), row.restriction) for row in actual] == [
        ("cc-by,cc-by-nc,mit", 0.2),
        ("cc-by,cc-by-nc,mit,proprietary", 1.0),
        ("unknown", 0.9),
        ("", 0.0),
    ]
