"""Secret detection by known patterns and randomness tests, using built-in Spark functions and no shuffle.

Each long token is assigned the smallest encoding that matches it and scored with three tests, each giving
a z-score: chi-squared uniformity over the alphabet, runs of character classes, and serial correlation.
For a random token the scores stay near 0. For words and identifiers they grow with the square root of
the length. The null hypothesis is therefore that the token is ordinary text, and the test has more power
for longer tokens. A length-weighted Benjamini-Hochberg procedure controls the false discovery rate
among each document's tokens. A prefix such as "key-" would mask a token's real encoding, so long parts
delimited by hyphens and underscores are tested as well.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    concat,
    exp,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from dockcast.llm.corpus import doc_id, valid_text
from dockcast.llm.expressions import let, prefix_sums

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Splits a token into chunks that overlap by one symbol, so a huge token is never materialised as one symbol array.
_OVERLAPPING_CHUNKS = "(?=(.{2,4097})).{1,4096}"
# Minimum distance of words and identifiers from random, in z-score units per square root of the token length.
_NON_SECRET_DISTANCE = 1.0


class _Encoding(NamedTuple):
    """The regex that identifies tokens in an encoding, and the encoding's character classes."""

    pattern: str
    classes: tuple[str, ...]


# In priority order. Single-case letters without digits are never treated as a separate alphabet.
_ENCODINGS = (
    _Encoding("^[0-9a-f]+$", (string.digits, "abcdef")),
    _Encoding("^[0-9A-F]+$", (string.digits, "ABCDEF")),
    _Encoding("^(?=.*[2-7][A-Z])[2-7A-Z]+$", ("234567", string.ascii_uppercase)),
    _Encoding("^(?=.*[0-9][A-Z])[0-9A-Z]+$", (string.digits, string.ascii_uppercase)),
    _Encoding("^(?=.*[0-9][a-z])[0-9a-z]+$", (string.digits, string.ascii_lowercase)),
    _Encoding(
        "^[0-9A-Za-z]+$",
        (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    ),
    _Encoding(
        "", ("+/" + string.digits, string.ascii_uppercase, string.ascii_lowercase)
    ),
)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``start``, ``end`` and ``value``, with offsets derived from the gaps."""

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        matches = zip_with(
            values,
            F.slice(ends, 2, F.size(values)),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(F.size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def _sum_over(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def _sum_over_adjacent_pairs(
    token: Column, encoding: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term`` over all pairs of adjacent symbols, passing each symbol as its 1-based index in the alphabet."""

    def sum_pairs(codes: Column) -> Column:
        num_pairs = F.size(codes) - 1
        return _sum_over(
            zip_with(F.slice(codes, 1, num_pairs), F.slice(codes, 2, num_pairs), term),
            lambda x: x,
        )

    def sum_chunk(chunk: Column) -> Column:
        return let(
            transform(
                split(chunk, ""), lambda symbol: instr(encoding["alphabet"], symbol)
            ),
            sum_pairs,
        )

    return _sum_over(regexp_extract_all(token, lit(_OVERLAPPING_CHUNKS), 1), sum_chunk)


def _detect_encoding(token: Column) -> Column:
    """Return the ``alphabet``, each symbol's class, and the probabilities that two and three symbols share a class."""

    def to_struct(classes: tuple[str, ...]) -> Column:
        alphabet = "".join(classes)
        probabilities = [len(symbols) / len(alphabet) for symbols in classes]
        return struct(
            lit(alphabet).alias("alphabet"),
            lit(
                "".join(
                    str(class_id) * len(symbols)
                    for class_id, symbols in enumerate(classes)
                )
            ).alias("classes"),
            lit(sum(p**2 for p in probabilities)).alias("two_alike"),
            lit(sum(p**3 for p in probabilities)).alias("three_alike"),
        )

    return coalesce(
        *(
            when(token.rlike(pattern), to_struct(classes))
            for pattern, classes in _ENCODINGS
        )
    )


def _uniformity_z_score(token: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared statistic over the alphabet, standardised by its exact mean and variance."""
    length = F.length(token)
    size = F.length(encoding["alphabet"])
    symbols = split(encoding["alphabet"], "")
    sum_of_squares = _sum_over(
        symbols, lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2)
    )
    return (size * sum_of_squares / length - length - (size - 1)) / sqrt(
        2 * (size - 1) * (1 - 1 / length)
    )


def _runs_z_score(token: Column, encoding: Column) -> Column:
    """Return the standardised number of runs of digits, uppercase letters and lowercase letters."""

    def get_class(code: Column) -> Column:
        return substring(encoding["classes"], code, 1)

    num_pairs = F.length(token) - 1
    p2 = encoding["two_alike"]
    p3 = encoding["three_alike"]
    transitions = _sum_over_adjacent_pairs(
        token, encoding, lambda a, b: (get_class(a) != get_class(b)).cast("int")
    )
    return (transitions - num_pairs * (1 - p2)) / sqrt(
        num_pairs * p2 * (1 - p2) + 2 * (num_pairs - 1) * (p3 - p2 * p2)
    )


def _serial_correlation_z_score(token: Column, encoding: Column) -> Column:
    """Return the standardised lag-1 autocorrelation of the symbols, centred on the alphabet's mean index."""
    size = F.length(encoding["alphabet"])
    mean = (size + 1) / 2
    variance = (size * size - 1) / 12
    sum_of_products = _sum_over_adjacent_pairs(
        token, encoding, lambda a, b: (a - mean) * (b - mean)
    )
    return sum_of_products / variance / sqrt(F.length(token) - 1)


def randomness_scores(token: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` z-scores for a token of two or more Base64 characters."""
    tests = {
        "uniformity": _uniformity_z_score,
        "runs": _runs_z_score,
        "serial": _serial_correlation_z_score,
    }

    def score(normalized: Column, encoding: Column) -> Column:
        return struct(
            *(test(normalized, encoding).alias(name) for name, test in tests.items())
        )

    standard_base64 = translate(token, "-_", "+/")
    return let(
        standard_base64,
        lambda value: let(
            _detect_encoding(value), lambda encoding: score(value, encoding)
        ),
    )


def _p_value(token: Column) -> Column:
    """Return a normal tail bound on the probability that ordinary text of this length looks at least this random."""
    distance = let(
        randomness_scores(token),
        lambda z: sqrt(z["uniformity"] ** 2 + z["runs"] ** 2 + z["serial"] ** 2),
    )
    margin = _NON_SECRET_DISTANCE * sqrt(F.length(token)) - distance
    return let(margin, lambda x: when(x > 0, exp(-x * x / 2) / 2).otherwise(1.0))


def _bonferroni_p_value(token: Column, min_length: int) -> Column:
    """Return the Bonferroni-corrected minimum p-value over a token and its long parts."""
    parts = F.filter(split(token, "[-_]"), lambda part: F.length(part) >= min_length)
    candidates = array_distinct(array_append(parts, token))
    return let(
        candidates,
        lambda values: array_min(transform(values, _p_value)) * F.size(values),
    )


def _select_significant_tokens(tokens: Column, fdr: float, min_length: int) -> Column:
    """Return the tokens flagged by the Benjamini-Hochberg step-up procedure, weighting p-values by token length."""

    def rank_tokens(total_length: Column) -> Column:
        def score_token(token: Column) -> Column:
            weighted_p = (
                _bonferroni_p_value(token["value"], min_length)
                * total_length
                / F.length(token["value"])
            )
            return struct(
                weighted_p.alias("level"),
                token["start"].alias("start"),
                token["end"].alias("end"),
            )

        return sort_array(transform(tokens, score_token))

    def apply_step_up(ranked: Column) -> Column:
        passing_ranks = transform(
            ranked, lambda token, i: when(token["level"] <= fdr * (i + 1), i + 1)
        )
        return F.slice(ranked, 1, coalesce(array_max(passing_ranks), lit(0)))

    return let(
        let(_sum_over(tokens, lambda token: F.length(token["value"])), rank_tokens),
        apply_step_up,
    )


def scan_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.05, min_token_length: int = 20
) -> DataFrame:
    """Return one row per input row: ``doc_id`` and the secret ``spans``, an array of ``kind``, ``start`` and ``end``.

    Offsets are 0-based code points, end exclusive. The kinds are ``assign`` (a password, secret, token
    or API key with a value of 12 or more characters), ``access`` (a cloud access key), ``hex`` (16 or
    more hex digits) and ``random``. Spans of different kinds may overlap; they are ordered by start, then
    by kind as listed. Null and empty texts have no spans. Null and duplicate ids are passed through.
    Tokens with tied weighted p-values are either all flagged or all left unflagged.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < false_discovery_rate < 1 or min_token_length < 2:
        raise ValueError(
            "give a false discovery rate between 0 and 1, and a token length of at least 2"
        )

    def has_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match["value"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def to_sort_keys(kind_id: int, matches: Column) -> Column:
        return transform(
            matches,
            lambda m: struct(
                m["start"].alias("start"),
                lit(kind_id).alias("kind"),
                m["end"].alias("end"),
            ),
        )

    def with_kind_name(span: Column) -> Column:
        kind = array(*map(lit, KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def find_spans(text: Column) -> Column:
        tokens = _find_matches(
            text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_token_length},}}"
        )
        by_kind = (
            F.filter(_find_matches(text, _ASSIGNMENT), has_long_value),
            _find_matches(text, _ACCESS_KEY),
            _find_matches(text, _HEX),
            let(
                tokens,
                lambda matches: _select_significant_tokens(
                    matches, false_discovery_rate, min_token_length
                ),
            ),
        )
        return transform(
            sort_array(concat(*(to_sort_keys(*pair) for pair in enumerate(by_kind)))),
            with_kind_name,
        )

    return docs.select(doc_id(), let(valid_text(), find_spans).alias("spans"))
