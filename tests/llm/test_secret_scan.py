"""Test secret patterns and randomness scoring against Python references. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from dockcast.llm import jobs
from dockcast.llm.secret_scan import PATTERN_KINDS, randomness_scores, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_docs, stored_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows

BASE62 = string.digits + string.ascii_letters
ALPHABETS = [
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    BASE62[:36],
    BASE62,
    BASE62 + "-_",
]
NON_SECRET_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS2",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "org/apache/spark/sql/catalyst/expressions",
    "state-of-the-art-results-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "-" * 40,
]


def pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, texts: list[str]) -> list[list[tuple]]:
    return [
        list(map(tuple, row.spans))
        for row in sorted(scan_secrets(make_numbered_docs(spark, texts)).collect())
    ]


def generate_random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def compute_flagged_rate(spans: list[list[tuple]]) -> float:
    return np.mean(
        [any(kind == "random" for kind, _, _ in doc_spans) for doc_spans in spans]
    )


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(0)
    parts = [
        *" =:\"'\n😀é",
        "Token",
        "ſecret",
        "API_KEY",
        "password=",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "x.y/z+",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += ["token=password: abcdefghijklmnop", "0123456789abcdef 😀 " * 700]
    expected = list(map(pattern_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(PATTERN_KINDS)
    assert [
        [span for span in spans if span[0] != "random"]
        for spans in run_secret_scan(spark, texts)
    ] == expected


def test_scores_of_random_tokens_are_standard_normal(spark):
    tokens = [
        token
        for alphabet in ALPHABETS
        for token in generate_random_tokens(alphabet, 200, 300)
    ]
    scored_df = make_numbered_docs(spark, tokens).withColumn(
        "scores", randomness_scores(col("text"))
    )
    scores = np.array(sorted(collect_rows(scored_df.select("doc_id", "scores.*"))))
    per_alphabet = scores[:, 1:].reshape(len(ALPHABETS), -1, 3)
    assert per_alphabet.mean(axis=1) == pytest.approx(0, abs=0.2)
    assert per_alphabet.std(axis=1) == pytest.approx(1, abs=0.2)


def test_flags_random_tokens_but_not_non_secret_tokens(spark):
    tokens = [
        token
        for alphabet in ALPHABETS
        for token in generate_random_tokens(alphabet, 40, 60)
    ]
    spans = run_secret_scan(
        spark, [*NON_SECRET_TOKENS, *(f"é {token}." for token in tokens)]
    )
    assert spans[: len(NON_SECRET_TOKENS)] == [[]] * len(NON_SECRET_TOKENS)
    assert (
        np.mean(
            [
                ("random", 2, 42) in doc_spans
                for doc_spans in spans[len(NON_SECRET_TOKENS) :]
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("prefix", ["key-", "sk_live_"])
def test_flags_prefixed_keys(spark, prefix):
    keys = [
        prefix + token
        for alphabet in ALPHABETS[:4]
        for token in generate_random_tokens(alphabet, 32, 50)
    ]
    assert compute_flagged_rate(run_secret_scan(spark, keys)) > 0.95


def plain_p_value(token: str) -> float:
    token, digits, uppercase, lowercase = (
        token.replace("-", "+").replace("_", "/"),
        BASE62[:10],
        BASE62[36:],
        BASE62[10:36],
    )
    encodings = [
        ("", [digits, lowercase[:6]]),
        ("", [digits, uppercase[:6]]),
        ("[2-7][A-Z]", ["234567", uppercase]),
        ("[0-9][A-Z]", [digits, uppercase]),
        ("[0-9][a-z]", [digits, lowercase]),
        ("", [digits, uppercase, lowercase]),
        ("", ["+/" + digits, uppercase, lowercase]),
    ]
    classes = next(
        charsets
        for pattern, charsets in encodings
        if set(token) <= set("".join(charsets)) and re.search(pattern, token)
    )
    alphabet = "".join(classes)
    n = len(token)
    counts = Counter(token)
    size = len(alphabet)
    symbol_classes = [
        next(charset for charset in classes if symbol in charset) for symbol in token
    ]
    chi_squared = sum(
        (counts[symbol] - n / size) ** 2 / (n / size) for symbol in alphabet
    )
    sum_p2, sum_p3 = (
        sum((len(charset) / size) ** power for charset in classes) for power in (2, 3)
    )
    transitions = sum(left != right for left, right in pairwise(symbol_classes))
    standardized_indexes = (
        np.array([*map(alphabet.index, token)]) - np.mean(range(size))
    ) / np.std(range(size))
    distance = math.hypot(
        (chi_squared - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n),
        (transitions - (n - 1) * (1 - sum_p2))
        / math.sqrt(
            (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
        ),
        standardized_indexes[1:] @ standardized_indexes[:-1] / math.sqrt(n - 1),
    )
    return (
        math.exp(-((math.sqrt(n) - distance) ** 2) / 2) / 2
        if distance < math.sqrt(n)
        else 1.0
    )


def plain_discoveries(text: str) -> list[tuple]:
    tokens = list(re.finditer("[A-Za-z0-9+/_-]{20,}", text))
    weighted_p_values = []
    for token in tokens:
        variants = {
            token[0],
            *(part for part in re.split("[-_]", token[0]) if len(part) >= 20),
        }
        weight = len(token[0]) / sum(len(other[0]) for other in tokens)
        weighted_p_values.append(
            min(map(plain_p_value, variants)) * len(variants) / weight
        )
    threshold = max(
        (
            p
            for rank, p in enumerate(sorted(weighted_p_values), start=1)
            if p <= 0.05 * rank
        ),
        default=-1,
    )
    return [
        ("random", *token.span())
        for token, p in zip(tokens, weighted_p_values)
        if p <= threshold
    ]


def test_random_spans_match_reference_including_ties(spark):
    rng = random.Random(3)
    keys = [
        token
        for alphabet in ALPHABETS
        for length in (20, 22, 30)
        for token in generate_random_tokens(alphabet, length, 4)
    ]
    pool = [*NON_SECRET_TOKENS * 9, *keys, *(f"key-{key}" for key in keys[::2])]
    texts = [
        " ".join(rng.choices(pool, k=rng.randint(1, 12)) * (1 + i % 2))
        for i in range(200)
    ]
    actual = [
        [span for span in spans if span[0] == "random"]
        for spans in run_secret_scan(spark, texts)
    ]
    assert (
        actual == list(map(plain_discoveries, texts))
        and 0.5 < compute_flagged_rate(actual) < 1
    )


def test_very_long_tokens_are_scored_in_full(spark):
    [blob] = generate_random_tokens(BASE62, 300_000, 1)
    assert run_secret_scan(spark, [blob, blob[:100_000] + "z" * 200_000]) == [
        [("random", 0, 300_000)],
        [],
    ]


def test_short_tokens_need_more_evidence_among_many_candidates(spark):
    filler = " ".join(NON_SECRET_TOKENS * 5)
    short_tokens = generate_random_tokens(BASE62, 20, 40)
    long_tokens = generate_random_tokens(BASE62, 64, 40)
    spans = run_secret_scan(
        spark,
        [*short_tokens, *(f"{filler} {token}" for token in short_tokens + long_tokens)],
    )
    assert (
        compute_flagged_rate(spans[:40])
        > 0.7
        > 0.4
        > compute_flagged_rate(spans[40:80])
    )
    assert spans[80:] == [[("random", len(filler) + 1, len(filler) + 65)]] * 40


def test_report_matches_reference_without_udfs_or_shuffles(spark, medium):
    report = jobs.secret_scan(spark, medium)
    assert not any(
        operator in get_physical_plan(report).partition("\n\n")[0]
        for operator in ("Python", "Arrow", "Exchange")
    )
    results_by_id = {row.doc_id: row for row in report.collect()}
    for row in stored_rows(medium):
        spans, result = pattern_spans(row["text"]), results_by_id.pop(row["doc_id"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(result[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in result.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
    assert not results_by_id


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    assert_same_rows(scan_secrets(odd_docs), [(row[0], []) for row in EDGE_CASE_ROWS])
    assert collect_rows(scan_secrets(no_docs)) == []
