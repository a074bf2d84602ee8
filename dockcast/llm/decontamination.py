"""Benchmark decontamination of training documents using greedy string tiling.

A seed is an n-gram of ``min_match`` words, or the entire item if it is shorter. A single pass reduces each
document to the words covered by seeds that may occur in the benchmark. These excerpts are joined to the items
by seed, and each candidate pair that could reach the coverage threshold is tiled. Tiles can match in any order,
so reordered passages are detected.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from dockcast.llm.corpus import KEY_TYPE, doc_key, valid_text, exclude_by_keys
from dockcast.llm.hashing import hash_strings, hash_windows, sorted_distinct
from dockcast.llm.tasks import map_rows
from dockcast.llm.tiling import greedy_tiles
from dockcast.operators.joins import compute_key_weights, salted_join
from dockcast.session import store

_WORD = re.compile(r"\w+")
# Unicode blocks for scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    r"\U00020000-\U0003ffff"
)
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
# In these scripts, a token is one letter plus its combining marks and any leading or trailing Thai or Lao vowels.
_WORD_OR_LETTER = regex.compile(
    rf"[เ-ไເ-ໄ]?(?=\w)[{_UNSPACED}][\p{{M}}ะาำະາຳ]*|(?:(?![{_UNSPACED}])[\p{{L}}\p{{N}}_])+"
)
# Sentinel for words omitted from an excerpt, so that no tile can span the gap.
_GAP = 0
# Seeds found in more items than this are common phrases, and are excluded from the join if no match can be lost.
_COMMON_SEED_MIN_ITEMS = 3
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching documents to benchmark items.

    A document matches an item if tiles of at least ``min_match`` words cover ``min_coverage`` of the item.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, each letter is a word.
    An item shorter than ``min_match`` words matches only where it appears in full, so exclude bare answers such
    as "yes" from the benchmark. ``filter_bits`` is the size of the seed bitmap broadcast to every task. It only
    affects performance; allow about 30 bits per benchmark word.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    filter_bits: int = 1 << 26

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1 or self.filter_bits < 1:
            raise ValueError(f"cannot measure overlap with {self}")

    def words_needed(self, item_length: int) -> int:
        """Return the minimum number of an item's words that the tiles must cover."""
        return math.ceil(Fraction(str(self.min_coverage)) * item_length)

    def seed_words(self, item_length: int) -> int:
        """Return an item's seed length in words, which is also its minimum tile length."""
        return min(self.min_match, item_length)


def _hash_words(text: str) -> np.ndarray:
    """Tokenize a text and hash each word. Both patterns split spaced text the same way, but ``_WORD`` is faster."""
    pattern = _WORD_OR_LETTER if _HAS_UNSPACED.search(text) else _WORD
    return hash_strings(pattern.findall(text.casefold())).view(np.int64)


def _hash_seeds(words: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the seed starting at each word position."""
    return hash_windows(words.view(np.uint64), width).view(np.int64)


def _tokenize_benchmark(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    def tokenize_item(item: dict, text: str) -> Iterator[tuple]:
        if len(words := _hash_words(text)):
            yield item, words, _hash_seeds(words, config.seed_words(len(words)))

    texts = (
        benchmark.select(col("item_id").alias("doc_id"), "text")
        .select(doc_key(), valid_text())
        .distinct()
    )
    return map_rows(
        texts, tokenize_item, f"item {KEY_TYPE}, words array<long>, seeds array<long>"
    )


def _build_seed_bitmap(items: DataFrame, num_bits: int) -> np.ndarray:
    """Build a fixed-size bitmap in which each benchmark seed sets one bit."""
    set_bits = items.select(explode("seeds").alias("seed")).select(
        pmod("seed", lit(num_bits)).alias("bit")
    )
    mask = expr("shiftleft(1L, int(bit & 63))")
    masks = (
        set_bits.groupBy(shiftright("bit", 6).alias("at"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64 + 1, np.int64)
    bitmap[masks["at"].to_numpy()] = masks["mask"].to_numpy()
    return bitmap


def _extract_candidate_excerpts(
    docs: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """For each document with a bitmap hit, return the candidate seeds, the words they cover and the word positions."""
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(items, config.filter_bits)
    )
    seed_width = least(size("words"), lit(config.min_match))
    widths = [width for (width,) in items.select(seed_width).distinct().collect()]

    def extract_excerpt(doc: dict, text: str) -> Iterator[tuple]:
        words, candidate_seeds = _hash_words(text), []
        covered = np.zeros(len(words), bool)
        for width in widths:
            seeds = _hash_seeds(words, width)
            bits = seeds % config.filter_bits
            if len(hits := np.flatnonzero(bitmap.value[bits >> 6] >> (bits & 63) & 1)):
                covered[hits[:, None] + np.arange(width)] = True
                candidate_seeds.append(seeds[hits])
        if candidate_seeds:
            positions = np.flatnonzero(covered | np.roll(covered, 1)).astype(np.int32)
            yield doc, sorted_distinct(np.concatenate(candidate_seeds)), np.where(
                covered, words, _GAP
            )[positions], positions

    schema = (
        f"doc {KEY_TYPE}, seeds array<long>, excerpt array<long>, positions array<int>"
    )
    return map_rows(
        docs.select(doc_key(), valid_text()), extract_excerpt, schema
    ).distinct()


def _select_probe_seeds(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Select the seeds to use as join keys for each item.

    An item's common seeds are assumed to match, most frequent first, as long as their combined coverage stays
    below the threshold. Any matching document must then share at least one of the remaining seeds.
    ``reach`` is the maximum number of additional words a seed can cover, and ``shortfall`` is the number of
    words the item still needs to meet the threshold.
    """

    def select_probes(
        item: dict, item_length: int, seeds: list[dict]
    ) -> Iterator[tuple]:
        required = config.words_needed(item_length)
        assumed_covered = set()
        probes = []
        for seed in seeds:
            positions = {
                start + offset
                for start in seed["starts"]
                for offset in range(config.seed_words(item_length))
            }
            if (
                seed["weight"] > _COMMON_SEED_MIN_ITEMS
                and len(assumed_covered) + len(positions - assumed_covered) < required
            ):
                assumed_covered |= positions
            else:
                probes.append((seed["seed"], positions))
        for seed, positions in probes:
            yield item, seed, len(positions - assumed_covered), required - len(
                assumed_covered
            )

    exploded = items.select(
        "item", size("words").alias("size"), posexplode("seeds").alias("start", "seed")
    )
    seeds = exploded.groupBy("item", "size", "seed").agg(
        collect_list("start").alias("starts")
    )
    weights = compute_key_weights(seeds, ["seed"])
    weighted_seeds = salted_join(
        seeds, weights, ["seed"], spread_by=["item"], weights=weights
    )
    seeds_by_frequency = sort_array(
        collect_list(struct("weight", "seed", "starts")), asc=False
    )
    schema = f"item {KEY_TYPE}, seed long, reach int, shortfall int"
    return map_rows(
        weighted_seeds.groupBy("item", "size").agg(seeds_by_frequency),
        select_probes,
        schema,
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc`` (the document key), ``doc_id``, ``item_id``, ``coverage`` and ``tiles``,
    which uses zero-based word positions. On either side, texts that are null, empty or contain no words never
    match. Null ids are preserved. Rows with the same id and text are deduplicated.
    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """

    def match_pair(
        doc: dict, item_id: int | None, words: list, excerpt: list, positions: list
    ) -> Iterator[tuple]:
        tiles = greedy_tiles(words, excerpt, config.seed_words(len(words)))
        num_covered = sum(tile.length for tile in tiles)
        if num_covered >= config.words_needed(len(words)):
            doc_tiles = [
                (item_start, positions[excerpt_start], length)
                for item_start, excerpt_start, length in sorted(tiles)
            ]
            yield doc, doc["doc_id"], item_id, num_covered / len(words), doc_tiles

    items = store(_tokenize_benchmark(benchmark, config))
    excerpts = store(_extract_candidate_excerpts(docs, items, config))
    hits = salted_join(
        excerpts.select("doc", explode("seeds").alias("seed")),
        _select_probe_seeds(items, config),
        ["seed"],
    )
    coverage_bounds = hits.groupBy("doc", "item", "shortfall").agg(
        F.sum("reach").alias("reach")
    )
    candidate_pairs = store(
        coverage_bounds.filter(col("reach") >= col("shortfall")).select("doc", "item")
    )
    joined = salted_join(candidate_pairs, items.select("item", "words"), ["item"]).join(
        excerpts.hint("merge"), "doc"
    )
    schema = f"doc {KEY_TYPE}, doc_id long, item_id long, coverage double, tiles {_TILES_TYPE}"
    return map_rows(
        joined.select("doc", "item.doc_id", "words", "excerpt", "positions"),
        match_pair,
        schema,
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``coverage`` per input row.

    Coverage ties go to the smallest item id. ``item_id`` and ``coverage`` are null for uncontaminated documents.
    """
    best_match = F.min(struct((-col("coverage")).alias("order"), "item_id", "coverage"))
    match_stats = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        docs.select(doc_key())
        .join(match_stats.hint("merge"), "doc", "left")
        .select(
            "doc.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. An empty benchmark drops nothing."""
    return exclude_by_keys(
        docs, find_benchmark_matches(docs, benchmark, config).select("doc")
    )
