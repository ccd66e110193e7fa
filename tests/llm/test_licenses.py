"""Tests for the license scan on known texts, with its pruning bounds checked against brute-force matching."""

from __future__ import annotations

import random
import re
import textwrap
import time
from itertools import combinations, pairwise

import pytest

from blotter.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from blotter.llm.licenses import scan_licenses
from tests.llm.made_up import bag, documents, make_edge_case_rows, prose, words


def dice(left: str, right: str) -> float:
    a = set(pairwise(left.split()))
    b = set(pairwise(right.split()))
    return 2 * len(a & b) / (len(a) + len(b))


def wrap_paragraphs(text: str, width: int = 72, prefix: str = "") -> str:
    paragraphs = re.split(r"(?<=[.:]) (?=[A-Z])", " ".join(text.split()))
    wrapped = (
        textwrap.fill(paragraph, width, break_long_words=False)
        for paragraph in paragraphs
    )
    return textwrap.indent("\n\n".join(wrapped), prefix, lambda line: True)


def test_detects_every_template_embedded_in_prose(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(rng, 5)}\n\n{' '.join(text.split())}\n\n{prose(rng, 5)}"
        for _, text in TEMPLATES
    ]
    actual = bag(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "license", "dice"
    )
    assert set(actual) == {
        (doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)
    }


def test_detects_multi_paragraph_license_in_long_document(spark):
    rng = random.Random(2)
    layouts = [
        (72, "", "\n\n"),
        (1_000, "", "\r\n\r\n"),
        (60, "# ", "\n"),
        (72, "", " "),
    ]
    cases = [
        (name, wrap_paragraphs(text, *layout), sep)
        for name, text in LICENSE_TEXTS.items()
        for *layout, sep in layouts
    ]
    texts = [
        sep.join((prose(rng, 40), passage, prose(rng, 40))) for _, passage, sep in cases
    ]
    scanned = scan_licenses(documents(spark, enumerate(texts))).collect()
    actual = {
        row.doc_id: (row.licenses, row.dice, row.matches[0].passage)
        for row in scanned
        if row.matches
    }
    assert actual == {
        doc_id: ([name], 1.0, passage)
        for doc_id, (name, passage, _) in enumerate(cases)
    }


def test_detects_adjacent_and_interrupted_licenses(spark):
    rng = random.Random(3)
    adjacent_licenses = ["BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-3.0", "MIT"]
    interrupted = wrap_paragraphs(LICENSE_TEXTS["MIT"]).replace(
        "\n\n", "\n" + "All rights reserved.\n" * 500, 1
    )
    cases = {
        "\n\n".join(
            wrap_paragraphs(LICENSE_TEXTS[name]) for name in adjacent_licenses
        ): adjacent_licenses,
        interrupted: ["LicenseRef-All-Rights-Reserved", "MIT"],
        wrap_paragraphs(LICENSE_TEXTS["Zlib"], width=1): ["Zlib"],
        "Released under\nthe ISC\nLicense": ["ISC"],
    }
    texts = {
        f"{prose(rng, 40)}\n{passage}\n{prose(rng, 40)}": names
        for passage, names in cases.items()
    }
    assert {
        row.text: row.licenses
        for row in scan_licenses(documents(spark, enumerate(texts))).collect()
    } == texts


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_finds_best_matching_line_span(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"L{length:02d}", " ".join(words(rng, length))) for length in range(2, 40, 3)
    ]
    texts, expected = [], {}
    for doc_id, (_, template) in enumerate(templates * 5):
        tokens = [
            *words(rng, 12),
            *(word for word in template.split() if rng.random() < 0.95),
            *words(rng, 12),
        ]
        texts.append(
            "".join(word + rng.choice([" ", " ", " ", "\n", "\n\n"]) for word in tokens)
        )
        lines = [line for line in texts[-1].split("\n") if line]
        spans = (
            " ".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        )
        if (
            best_score := max(
                dice(span, candidate) for span in spans for _, candidate in templates
            )
        ) >= percent / 100:
            expected[doc_id] = best_score

    scanned = scan_licenses(
        documents(spark, enumerate(texts)), templates, percent
    ).collect()
    actual = {
        row.doc_id: max(match.dice for match in row.matches)
        for row in scanned
        if row.matches
    }
    assert expected and actual == expected


def test_tolerates_formatting_spelling_and_small_edits(spark):
    # The copyright holders are fictional.
    texts = {
        "# Copyright (c) 2020 Example Ltd\n"
        + LICENSE_TEXTS["MIT"].upper().replace(", ", ",\n# "): ["MIT"],
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("\n", " ")
        .replace("the copyright holder", "Example Ltd"): ["BSD-3-Clause"],
        "Some words first. This work is licenced under CC BY-SA 4.0. More words follow here.": [
            "CC-BY-SA-4.0"
        ],
        "(c) Example. All rights reserved.\n// SPDX-License-Identifier: ISC": [
            "ISC",
            "LicenseRef-All-Rights-Reserved",
        ],
        "She studied at MIT, and her license to drive was released under protest.": [],
    }
    scanned = scan_licenses(documents(spark, enumerate(texts))).collect()
    assert {row.text: row.licenses for row in scanned} == texts


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_pruning_bounds_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"L{length:02d}", " ".join(words(rng, length))) for length in range(2, 40)
    ]
    texts = []
    for _, template in templates * 15:
        tokens = [
            word
            for word in template.split()[rng.randint(0, 5) :]
            if rng.random() < 0.95
        ]
        texts.append(" ".join(tokens + words(rng, rng.choice([0, 0, 2, 12]))))
    best_matches = (
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    )
    expected = {
        (doc_id, name, -score)
        for doc_id, (score, name) in enumerate(best_matches)
        if -score >= percent / 100
    }

    scanned = scan_licenses(documents(spark, enumerate(texts)), templates, percent)
    assert (
        expected
        and set(bag(scanned.filter("license IS NOT NULL"), "doc_id", "license", "dice"))
        == expected
    )


def test_notice_resolves_to_stated_license_or_unknown(spark):
    # The copyright holder is fictional.
    texts = {
        "This work is licensed under the GPL.": ["GPL-unknown"],
        "This work is licensed under the AGPL.": ["AGPL-unknown"],
        "This work is licensed under the SSPL.": ["unknown"],
        "Licensed under the Apache License, Version 1.1.": ["Apache-unknown"],
        "Licensed under the Apache License,\nVersion 2.0.": ["Apache-2.0"],
        "Licensed under the Mozilla Public License, version 1.1": ["MPL-unknown"],
        "This work is licensed under CC BY-NC-SA 2.0": ["CC-BY-NC-SA-unknown"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": [
            "CC-BY-NC-4.0"
        ],
        "Copyright (c) 2020 Example Ltd, all rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "The tool is released under the terms of the GNU GPLv3, and its manual is available under CC0 too.": [
            "CC0-1.0",
            "GPL-3.0",
        ],
        "Licensed under the GPL. Licensed under the MIT License.": [
            "GPL-unknown",
            "MIT",
        ],
        "// SPDX-License-Identifier: EUPL-1.2": ["unknown"],
        "The pub is licensed under the old act, and this work is hard.": [],
    }
    assert {
        row.text: row.licenses
        for row in scan_licenses(documents(spark, enumerate(texts))).collect()
    } == texts


def test_runtime_scales_linearly_with_notices_per_document(spark, tmp_path):
    def time_scan(num_notices: int) -> float:
        text = "".join(
            f"Part{i} licensed under the MIT License\n" for i in range(num_notices)
        )
        documents(spark, [(1, text)]).write.parquet(path := f"{tmp_path}/{num_notices}")
        scanned = scan_licenses(spark.read.parquet(path))
        start = time.perf_counter()
        assert scanned.select("licenses").collect() == [(["MIT"],)]
        return time.perf_counter() - start

    small_seconds = time_scan(5_000)
    large_seconds = time_scan(50_000)
    assert large_seconds < 15 * small_seconds


def test_breaks_license_ties_alphabetically(spark):
    templates = [
        ("B", "the same words"),
        ("A", "The same words."),
        ("C", "one"),
        ("D", None),
    ]
    assert scan_licenses(
        documents(spark, [(1, "the same words")]), templates
    ).first().licenses == ["A"]


def test_edge_case_rows_have_no_matches(spark):
    docs = documents(spark, make_edge_case_rows())
    for templates in (TEMPLATES, ()):
        scanned = scan_licenses(docs, templates).filter(
            "license IS NULL AND dice IS NULL AND size(licenses) = 0"
        )
        assert bag(scanned, "doc_id", "text", "key") == bag(
            docs, "doc_id", "text", "key"
        )
    assert scan_licenses(documents(spark)).count() == 0


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample, capsys):
    scan_licenses(spark.read.parquet(f"{sample}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
