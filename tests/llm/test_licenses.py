"""Tests for license detection. The notices are synthetic test data and do not license anything."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.licenses import (
    Rule,
    parse_rules,
    standard_rules,
    active_detections,
    with_licenses,
)
from quayside.llm.queries import license_findings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the 'License');": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General\n * Public License v2.1": ["lgpl-2.1"],
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3": ["agpl-3.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Photo: CC BY-NC-SA 4.0. Text: CC BY 4.0": ["cc-by-nc-sa", "cc-by"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "the 3-Clause BSD License or GPLv3": ["bsd-3-clause", "gpl-3.0"],
    "MIT license, Apache 2.0 licensed": ["mit", "apache-2.0"],
    "Unter der Apache License. Mit Dank an alle.": ["apache"],
    "Publié sous licence MIT": ["mit"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the Apache License 2.0.": [],
    "Submit license forms; the apache licensee has a driving license.": [],
}


def collect_confirmed_labels(spark, texts, rules=None):
    scanned_df = with_licenses(documents(spark, enumerate(texts)), rules)
    rows = scanned_df.select(
        "doc_id", active_detections("detections")["label"]
    ).collect()
    return [labels for _, labels in sorted(rows)]


def test_notices_get_their_most_specific_label(spark):
    assert (
        dict(zip(NOTICES, collect_confirmed_labels(spark, NOTICES), strict=True))
        == NOTICES
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng, rules = random.Random(0), standard_rules()
    phrases = [*NOTICES, *[re.sub(r"\W+", " ", rule.pattern) for rule in rules]]
    phrases += [keyword for rule in rules for keyword in rule.keywords]
    phrases += [
        "license",
        "licensed under the",
        "version 2.0",
        "SPDX-License-Identifier:",
    ] * 40
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        padded_text = b" %b " % b" ".join(words)
        for rule in rules:
            matches = re.finditer(f" (?:{rule.expression})(?= )".encode(), padded_text)
            expected += [
                (doc_id, padded_text.count(b" ", 0, match.start()), rule.label)
                for match in matches
            ]
    scanned_df = with_licenses(documents(spark, enumerate(texts)))
    detections_df = scanned_df.selectExpr("doc_id", "inline(detections)")
    assert collect_sorted_rows(
        detections_df, "doc_id", "first_word", "label"
    ) == sorted(expected)
    assert len({label for *_, label in expected}) > 80


def test_resolves_overlapping_matches_by_priority_length_and_order(spark):
    rules = parse_rules("""
        [one]
        long    name     <a b> c d
        inner   mention  <b c>
        strong  tag      <d e>
        first   name     <x y>
        second  name     <x y>
        [other]
        nested  tag      <b>
        beside  mention  <y z>
        """)
    assert collect_confirmed_labels(
        spark, ["a b c d", "a b c d e", "x y z"], rules
    ) == [
        ["long", "nested"],
        ["nested", "inner", "strong"],
        ["first", "beside"],
    ]


def test_every_rule_match_contains_a_keyword():
    rules = standard_rules()
    assert len(rules) == len(set(rules)) > 250
    for rule in rules:

        @settings(max_examples=8, deadline=None, database=None)
        @given(st.from_regex(rule.expression, fullmatch=True))
        def assert_contains_keyword(phrase):
            assert any(keyword in f" {phrase} " for keyword in rule.keywords), rule

        if re.search(r"\||<[^>]*>[^(]*\)\?", rule.pattern):
            assert_contains_keyword()


def test_base_phrase_detections_match_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *NOTICES,
        "MIT",
        "license",
        "general public",
        "LICENSE",
        "é",
        "apache",
        "mité",
        "2",
    ]
    separators = [" ", "_", "\n--", "\u00a0", ""]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(n % 30))
        for n in range(300)
    ]
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"]}
    phrases["gpl"] = ["general", "public", "license"]

    data_dir = write_corpus(
        tmp_path, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    )
    for row in license_findings(spark, data_dir).collect():
        lowercase_text = texts[row.doc_id].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        labels_by_offset = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        labels = sorted(set(labels_by_offset.values()))
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_edge_case_rows_are_scanned_independently_without_truncation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} MIT License"),
        (21, "MIT License " * 20_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scanned_df = with_licenses(docs_df)
    assert scanned_df.columns == docs_df.columns and scanned_df.count() == len(rows)
    summary_df = scanned_df.selectExpr(
        "doc_id", "size(detections) AS n", "array_max(detections.first_word) AS last"
    )
    assert collect_sorted_rows(summary_df.filter("n != 0")) == [
        (20, 1, 150_000),
        (21, 20_000, 39_998),
    ]
    assert with_licenses(documents(spark, [])).isEmpty()


def test_rejects_rule_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        Rule("family", "label", "name", "no brackets")
