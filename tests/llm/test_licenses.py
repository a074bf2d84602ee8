"""Tests that licence scanning detects known texts and that its pruning bounds never drop a match."""

import random
import re
import time
from itertools import pairwise

import pytest

from dockcast.llm import jobs
from dockcast.llm.license_templates import TEMPLATES
from dockcast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    LONG,
    EDGE_CASE_ROWS,
    make_numbered_docs,
    generate_text,
    stored_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def run_license_scan(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(scan_licenses(make_numbered_docs(spark, texts), **options).collect())
    return [list(map(tuple, row.licenses)) for row in rows]


def test_each_embedded_template_matches_only_itself(spark):
    texts = [
        f"{generate_text(200, 1)}\n\n{text}\n\n{generate_text(200, 2)}"
        for _, text in TEMPLATES
    ]
    assert run_license_scan(spark, texts) == [[(name, 1.0)] for name, _ in TEMPLATES]


def test_normalises_text_and_detects_inline_notices(spark):
    mit_text = next(text for name, text in TEMPLATES if name == "MIT")
    comment_header = "\n".join(
        f"# {line}"
        for line in f"Copyright (c) 2020 Made Up\n\n{mit_text}".upper().split("\n")
    )
    texts = [
        comment_header,
        f"{LONG}. RELEASED under the M I T licence. Released under the MIT licence! All rights reserved. More.",
        "He lost his driving license and all his rights.",
    ]
    assert run_license_scan(spark, texts) == [
        [("MIT", 1.0)],
        [("LicenseRef-All-Rights-Reserved", 1.0), ("MIT", 1.0)],
        [],
    ]


def test_classifies_real_world_notice_variants(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "License: MIT": ["MIT"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "The code is available under the terms of the\n * GNU GPLv3, and always will be.": [
            "GPL-3.0"
        ],
        "Text is available under the Creative Commons Attribution-Share Alike 3.0 License;": [
            "CC-BY-SA-3.0"
        ],
        "Distributed under the Apache License 2.0": ["Apache-2.0"],
        "Copyright 2020 Made Up, all rights reserved worldwide": [
            "LicenseRef-All-Rights-Reserved"
        ],
        cc_notice.format("NoDerivatives"): ["CC-BY-ND-4.0"],
        cc_notice.format("NonCommercial-NoDerivatives"): ["CC-BY-NC-ND-4.0"],
        "Not licensed under the MIT License.": [],
        "It isn't released under the Mozilla Public License, version 2.0, but released under ISC.": [
            "ISC"
        ],
        "Not licensed under the GNU Affero General Public License, version 3.": [],
        "Licensed under the GNU General Public License, version 7.": [],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT": [
            "CC0-1.0"
        ],
        "   GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\nPreamble": [
            "LGPL-3.0"
        ],
        "   GNU LIBRARY GENERAL PUBLIC LICENSE\n      Version 2, June 1991\n\nPreamble": [
            "LGPL-2.0"
        ],
        "   GNU GENERAL PUBLIC LICENSE\n      Version 1, February 1989\n\nPreamble": [
            "GPL-1.0"
        ],
    }
    assert (
        dict(
            zip(
                notices,
                (
                    [name for name, _ in matches]
                    for matches in run_license_scan(spark, list(notices))
                ),
            )
        )
        == notices
    )


def test_scans_document_with_many_notices_within_time_limit(spark):
    lines = [
        f"Package p{i} is released under {('MIT', 'CC BY-NC 4.0')[i % 2]}."
        for i in range(20_000)
    ]
    start_time = time.monotonic()
    assert run_license_scan(spark, ["\n".join(lines)]) == [
        [("CC-BY-NC-4.0", 1.0), ("MIT", 1.0)]
    ]
    assert time.monotonic() - start_time < 90


def brute_force_scan(
    text: str, templates: list[tuple], threshold: float
) -> list[tuple]:
    """Compare all passages with all templates. Assumes normalised spelling and "lesser" as the only marker word."""

    def get_bigrams(passage: str) -> set[tuple]:
        return set(pairwise(re.findall(r"\w+", passage.lower())))

    paragraphs = text.split("\n\n")
    tokens = re.findall(r"\w+", text.lower())
    best_scores = {}
    passages = [text, *text.split("\n"), *re.split(r"\.\s+|\n", text)]
    passages += [
        " ".join(paragraphs[start : start + count])
        for start in range(len(paragraphs))
        for count in (1, 2)
    ]
    for start in (
        i for i, pair in enumerate(pairwise(tokens)) if pair == ("licensed", "under")
    ):
        passages += [
            " ".join(tokens[start : start + count])
            for count in range(3, 13)
            if start + 2 < len(tokens)
        ]
    for passage in passages:
        bigrams, has_marker = get_bigrams(passage), "lesser" in passage.lower()
        candidates = [
            (name, get_bigrams(template))
            for name, template in templates
            if ("lesser" in template) == has_marker
        ]
        neg_score, name = min(
            (
                -2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams in candidates
        )
        if -neg_score >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_score)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    """The templates are synthetic. Two of them have identical text, so they always tie."""
    rng = random.Random(0)
    shared_text = generate_text(25, 1)
    texts = []
    templates = [
        ("twin b", generate_text(12, 2)),
        ("twin a", generate_text(12, 2)),
        ("short", f"licensed under {generate_text(3, 3)}"),
    ]
    templates += [
        ("long", f"{shared_text}\n\n{generate_text(20, 4)}"),
        ("kin", f"{shared_text} {generate_text(6, 5)}"),
    ]
    templates += [("less", f"lesser {shared_text}")]
    for i in range(200):
        parts = [text.split(" ") for _, text in rng.choices(templates, k=2)] + [
            generate_text(5, -i).split()
        ]
        perturbed_parts = [
            [word for word in part[: rng.randint(3, 50)] if rng.random() > 0.05]
            or ["x"]
            for part in parts
        ]
        separators = rng.choices(
            [" ", ". ", "\n", "\n\n", "\n\n"], k=len(perturbed_parts)
        )
        texts.append(
            "".join(
                " ".join(part).title() + separator
                for part, separator in zip(perturbed_parts, separators)
            )
        )
    expected = [brute_force_scan(text, templates, threshold) for text in texts]
    assert {name for matches in expected for name, _ in matches} == dict(
        templates
    ).keys() - {"twin b"}
    assert (
        run_license_scan(spark, texts, templates=templates, threshold=threshold)
        == expected
    )


def test_report_detects_notices_without_udfs_or_shuffles(spark, medium):
    report = jobs.license_scan(spark, medium)
    assert not any(
        node in get_physical_plan(report).partition("\n\n")[0]
        for node in ("Python", "Arrow", "Exchange")
    )
    licenses_by_doc_id = {row.doc_id: row.licenses for row in report.collect()}
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    for row in stored_rows(medium):
        text, licenses = row["text"], licenses_by_doc_id[row["doc_id"]]
        assert all(
            name in licenses
            for notice, name in notices.items()
            if notice in text.split("\n")
        )
        assert "icens" in text.lower() or "rights" in text.lower() or not licenses


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(scan_licenses(odd_docs), [(row[0], []) for row in EDGE_CASE_ROWS])
    assert collect_rows(scan_licenses(no_docs)) == []
