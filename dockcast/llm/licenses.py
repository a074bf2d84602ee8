"""Licence detection using the Dice coefficient over word bigrams, with built-in Spark functions and no shuffle.

A licence rarely spans a whole document, so the candidate passages are the full text, each sentence, line and
short paragraph window, and the words starting at a notice prefix. Two lossless filters prune nearly all
comparisons: a passage must contain a prefilter word, and its bigram count must be close to the template's.

Related licences differ by only a word or two, too little for the coefficient to distinguish them. These
*marker* words must therefore match exactly between passage and template.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    arrays_overlap,
    call_function,
    concat,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from dockcast.functions.columns import array_literal
from dockcast.llm.corpus import doc_id, valid_text
from dockcast.llm.expressions import let
from dockcast.llm.license_templates import TEMPLATES

_WORD = r"[0-9]+\.[0-9]+|[\p{L}\p{N}]+"
_GRANT_VERBS = "licensed|released|distributed|published|available"
# (literals, pattern, replacement) rules for lower-cased text. They cover spelling variants, copyright statements
# (to the end of the sentence), negated notices, notice prefixes and version formats. Every match contains one of
# the "|"-separated literals, which are checked first because a substring search is much faster than a regex.
_NORMALISATION_RULES = (
    ("licenc", "licenc", "licens"),
    ("https:", "https:", "http:"),
    ("commercial", r"\bnon[- ]commercial", "noncommercial"),
    ("deriv", r"\bno[- ]?deriv(?:ative)?s", "noderivatives"),
    ("like", r"\bshare[- ]alike", "sharealike"),
    (
        "copyright",
        r"copyright +(?:\(c\) *|© *)?[0-9]{4}[^.\n]*?(?=all rights|[.\n]|\Z)",
        " ",
    ),
    (
        _GRANT_VERBS,
        rf"(?:\bnot|\bnever|\bno longer|n['’]t)\s+(?:be\s+|been\s+)?(?:{_GRANT_VERBS})\s+under\b",
        "not under",
    ),
    (
        f"license|{_GRANT_VERBS}",
        rf"\b(?:(?:{_GRANT_VERBS})\s+under\b|license(?:-identifier)? *:)(?:\s+(?:the|terms|of|an?)\b){{0,4}}",
        "licensed under ",
    ),
    (
        "gpl|gfdl|mpl|apache|license",
        r"\b(?:gnu )?([al]?gpl|gfdl|mpl|apache|license)[-, ]*(?:v\.? ?)?(?=[0-9]\b)",
        "$1 version ",
    ),
    ("version", r"(\bversion [0-9])\.0\b", "$1"),
)
# A notice can start mid-sentence, so candidates are also extracted wherever one of these prefixes occurs.
_NOTICE_PREFIXES = ("licensed under", "all rights")
_MAX_NOTICE_WORDS = 12
_MARKER = (
    r"(?<!\S)(?:(?<=version )[0-9]\S*|[0-9]\.[0-9]|[0-9](?= clause)|not under|nc|nd|sa|noncommercial|noderivatives"
    r"|sharealike|lesser|affero|(?<=gnu )library|endorse|advertising)(?!\S)"
)
_SENTENCE_BREAK = r"[.!?]\s+|\n"
# A line with no words, such as a bare comment marker, also separates paragraphs.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
# These occur in nearly every text, so they are not selective enough for the prefilter.
_STOP_WORDS = {"a", "and", "by", "in", "is", "of", "or", "the", "this", "to", "under"}
# Floating-point tolerance, so that rounding does not reject a value exactly on a bound.
_EPSILON = 1e-9


def _tokenize_template(template: str) -> list[str]:
    """Tokenize a template, applying the same normalisation as for documents."""
    text = template.lower()
    for _, pattern, replacement in _NORMALISATION_RULES:
        text = regex.sub(pattern, replacement.replace("$", "\\"), text)
    return regex.findall(_WORD, text)


def _min_overlap(size: int | Column, threshold: float) -> float | Column:
    """Return the minimum number of bigrams a set of this size must share with another to reach ``threshold``."""
    return size * (threshold / (2 - threshold)) - _EPSILON


def _select_prefilter_words(
    bigram_sets: Sequence[set[str]], threshold: float
) -> set[str]:
    """Greedily select words such that any passage matching a template must contain at least one of them.

    Longer words are preferred. Ties go to the word that occurs in the most templates, to keep the set small.
    """
    selected: set[str] = set()
    freq = Counter(
        word for bigrams in bigram_sets for word in set(" ".join(bigrams).split())
    )
    for bigrams in bigram_sets:
        uncovered = [
            pair for pair in map(str.split, bigrams) if selected.isdisjoint(pair)
        ]
        while len(uncovered) >= _min_overlap(len(bigrams), threshold):
            selected.add(
                max(
                    (w not in _STOP_WORDS, len(w), freq[w], w)
                    for pair in uncovered
                    for w in pair
                )[-1]
            )
            uncovered = [pair for pair in uncovered if selected.isdisjoint(pair)]
    return selected


def _normalise_text(text: Column) -> Column:
    def apply_rule(
        literals: str, pattern: str, replacement: str, col: Column
    ) -> Column:
        may_match = reduce(or_, map(col.contains, literals.split("|")))
        return when(may_match, regexp_replace(col, pattern, replacement)).otherwise(col)

    text = lower(text)
    for rule in _NORMALISATION_RULES:
        text = let(text, partial(apply_rule, *rule))
    return text


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    pairs = zip_with(
        words, F.slice(words, 2, F.size(words)), lambda a, b: concat(a, lit(" "), b)
    )
    return array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def _extract_passages(text: Column, max_paragraphs: int) -> Column:
    def build_windows(paragraphs: Column) -> Column:
        def build_windows_at(start: Column) -> Column:
            lengths = sequence(
                lit(1), least(lit(max_paragraphs), F.size(paragraphs) - start + 1)
            )
            return transform(
                lengths,
                lambda length: array_join(F.slice(paragraphs, start, length), "\n"),
            )

        return flatten(
            transform(sequence(lit(1), F.size(paragraphs)), build_windows_at)
        )

    paragraph_windows = let(split(text, _PARAGRAPH_BREAK), build_windows)
    passages = concat(
        array(text), paragraph_windows, split(text, "\n"), split(text, _SENTENCE_BREAK)
    )
    return array_distinct(concat(passages, _extract_notices(text)))


def _extract_notices(text: Column) -> Column:
    """Extract every n-gram of 3 to ``_MAX_NOTICE_WORDS`` words that starts with a notice prefix."""

    def get_prefixes(notice: Column) -> Column:
        lengths = sequence(lit(3), lit(_MAX_NOTICE_WORDS))
        return transform(
            lengths,
            lambda length: call_function("substring_index", notice, lit(" "), length),
        )

    pattern = rf"(?<!\S)(?=((?:{'|'.join(_NOTICE_PREFIXES)})(?: \S+){{1,{_MAX_NOTICE_WORDS - 2}}}))"
    return flatten(
        transform(
            regexp_extract_all(array_join(_tokenize(text), " "), lit(pattern), 1),
            get_prefixes,
        )
    )


def _best_match(words: Column, templates: Column, threshold: float) -> Column:
    """Return the closest template with the same markers and a compatible size, as a best-first sort key, or null."""

    def select_best(candidates: Column, bigrams: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return least(*sizes) >= _min_overlap(greatest(*sizes), threshold)

        def score(template: Column) -> Column:
            overlap = F.size(array_intersect(bigrams, template["bigrams"]))
            dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
            return struct((-dice).alias("order"), template["license"].alias("license"))

        return array_min(transform(F.filter(candidates, has_compatible_size), score))

    markers = sort_array(
        array_distinct(regexp_extract_all(array_join(words, " "), lit(_MARKER), 0))
    )
    return let(
        try_element_at(templates, array_join(markers, " ")),
        lambda group: when(
            group.isNotNull(),
            let(_bigrams(words), lambda bigrams: select_best(group, bigrams)),
        ),
    )


def _match_licenses(passages: Column, templates: Column, threshold: float) -> Column:
    """Return each licence matched by any passage with its highest score, in descending score order."""

    def deduplicate_by_license(ranked: Column) -> Column:
        def get_top_match(license_id: Column) -> Column:
            best = element_at(
                ranked, array_position(ranked["license"], license_id).cast("int")
            )
            return struct(license_id.alias("license"), (-best["order"]).alias("dice"))

        return transform(array_distinct(ranked["license"]), get_top_match)

    def match_passage(passage: Column) -> Column:
        return let(
            _tokenize(passage), lambda words: _best_match(words, templates, threshold)
        )

    matches = F.filter(
        transform(passages, match_passage),
        lambda match: -match["order"] >= threshold - _EPSILON,
    )
    return let(sort_array(matches), deduplicate_by_license)


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and ``licenses`` for each input row, the latter an array of (license, dice), best first.

    ``templates`` are (identifier, text) pairs. A passage matches its closest template if their Dice coefficient
    is at least ``threshold``; ties go to the first identifier in code point order. Case, punctuation, copyright
    statements and negated notices are ignored. Null and empty texts have no licences.
    Null and duplicate ids are passed through. Runtime is linear in text length and number of notices.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    bigram_sets, by_markers = [], defaultdict(list)
    for license_id, text in templates:
        words = _tokenize_template(text)
        bigram_sets.append(set(map(" ".join, pairwise(words))))
        markers = " ".join(sorted(set(regex.findall(_MARKER, " ".join(words)))))
        by_markers[markers].append(
            {"license": license_id, "bigrams": sorted(bigram_sets[-1])}
        )
    if not 0 < threshold <= 1 or not bigram_sets or not all(bigram_sets):
        raise ValueError(
            "give a threshold above 0 and up to 1, and templates of at least two words"
        )
    lookup = array_literal(
        [by_markers],
        "map<string, array<struct<license: string, bigrams: array<string>>>>",
    )[0]
    prefilter_words = array_literal(
        sorted(_select_prefilter_words(bigram_sets, threshold)), "string"
    )
    max_paragraphs = max(
        len(regex.split(_PARAGRAPH_BREAK, text)) for _, text in templates
    )

    def may_match(text: Column) -> Column:
        return arrays_overlap(_tokenize(text), prefilter_words)

    def extract_candidates(text: Column) -> Column:
        return when(
            may_match(text),
            F.filter(_extract_passages(text, max_paragraphs), may_match),
        ).otherwise(array())

    passages = let(_normalise_text(valid_text()), extract_candidates)
    return docs.select(
        doc_id(), _match_licenses(passages, lookup, threshold).alias("licenses")
    )
