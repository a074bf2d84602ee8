"""Exact substring deduplication using a sparse suffix array that is sorted per bucket.

A *window* is any ``min_length`` consecutive bytes of a text. Its *core* is its minimizer, the short substring
with the smallest hash, so equal windows have equal cores at equal offsets. Consecutive windows with the same
core form a *segment*.

1. Only the core hashes are shuffled initially. Segments with a unique core have no duplicates and are dropped.
2. The remaining segments are bucketed by core. Each bucket's suffixes after the core, and its reversed
   prefixes before it, are deep-shallow sorted; their longest common prefixes identify every repeat exactly.
3. An oversized bucket is salted and sorted in parts. Its distinct segments are then split into subsegments
   with longer cores and bucketed again, until the core spans a whole window.

Hashes are used only for candidate generation. Every removal is verified by a byte comparison.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    every,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from dockcast.llm.corpus import KEY_TYPE, doc_key, text_bytes
from dockcast.llm.expressions import let
from dockcast.llm.hashing import ODD_MULTIPLIER, mix, run_starts
from dockcast.llm.suffix_sort import deep_shallow_sort, prefix_groups
from dockcast.llm.tasks import map_partitions, map_rows
from dockcast.operators.bloom import build_bloom_filter_condition
from dockcast.operators.joins import salted_join
from dockcast.session import store

_SPANS_FIELD = "spans array<struct<start: int, end: int>>"
_WINDOWS_PER_CHUNK = 1 << 18
_POSITION_MASK = np.uint64((1 << 24) - 1)
_PIECES_PER_SEGMENT = 8

_Span = tuple[int, int]


class _Segment(NamedTuple):
    """A segment whose ``data`` begins at offset ``start`` in its text and has ``lead`` bytes before its core.

    A ``settled`` segment is known to be fully duplicated and is retained only for matching other segments.
    """

    doc: dict
    start: int
    lead: int
    settled: bool
    data: bytes


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    merged: list[_Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _select_cores(data: bytes, window: int, core: int) -> tuple[np.ndarray, ...]:
    """Return the start, end, core offset and core hash of each segment. ``core`` must be a power of two."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    width = 1
    while width < core:
        hashes = hashes[:-width] * (ODD_MULTIPLIER + 2 * width) + hashes[width:]
        width = 2 * width
        hashes ^= hashes >> 29
    hashes = mix(hashes)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - core + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = run_starts(minimizers)
    core_starts = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    ends = np.append(starts[1:], len(minimizers)) + window - 1
    return starts, ends, core_starts - starts, hashes[core_starts].view(np.int64)


def _segment_document(
    doc: dict, data: bytes, *, window: int, core: int
) -> Iterator[tuple]:
    """Yield segment offsets per chunk. Duplicates within a chunk are listed once and reported in ``spans``."""
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
        starts, ends, leads, cores = _select_cores(chunk, window, core)
        starts, ends = starts + offset, ends + offset
        first_seen, distinct, spans = {}, [], set()
        for index, span in enumerate(zip(starts.tolist(), ends.tolist())):
            first = first_seen.setdefault(data[slice(*span)], span)
            if first is span:
                distinct.append(index)
            else:
                spans.update((first, span))
        yield doc, _merge_spans(spans), *(
            arr[distinct].astype(np.int32) for arr in (starts, ends, leads)
        ), cores[distinct]


def _find_repeated_ranges(
    segments: Sequence[_Segment], window: int, core: int
) -> Iterator[_Span | None]:
    """Given segments with equal cores, yield the range of each that is covered by repeated windows, or None.

    Among segments that match for ``left_len`` bytes before the core, the longest match after the core
    is always with a neighbour in suffix order.
    """
    order, lcp = deep_shallow_sort(
        [segment.data[segment.lead + core :] for segment in segments]
    )
    rank_by_index = {index: rank for rank, index in enumerate(order)}
    max_left = [-1] * len(order)
    max_right = [-1] * len(order)
    for left_len, group in prefix_groups(
        *deep_shallow_sort([seg.data[: seg.lead][::-1] for seg in segments])
    ):
        for low, high in pairwise(sorted(map(rank_by_index.get, group))):
            right_len = min(lcp[low:high])
            if left_len + core + right_len >= window:
                for rank in (low, high):
                    max_left[rank], max_right[rank] = max(
                        max_left[rank], left_len
                    ), max(max_right[rank], right_len)
    for index, segment in enumerate(segments):
        rank = rank_by_index[index]
        yield (
            (segment.lead - max_left[rank], segment.lead + core + max_right[rank])
            if max_left[rank] >= 0
            else None
        )


def _next_core_length(window: int, core: int) -> int:
    return window - (window - core) // _PIECES_PER_SEGMENT


def _split_segment(segment: _Segment, window: int, core: int) -> Iterator[tuple]:
    """Split a segment at fixed offsets from its previous core, so that equal windows get equal new cores."""
    windows_per_piece = window - core + 1
    for core_start in range(segment.lead, -1, -windows_per_piece):
        first = max(core_start - windows_per_piece + 1, 0)
        last = min(core_start, len(segment.data) - window)
        if first <= last:
            piece = segment.data[first : last + window]
            core_hash = (
                xxh3_64_intdigest(segment.data[core_start : core_start + core]) >> 1
            )
            yield segment.doc, segment.start + first, None, core_start - first, segment.settled, piece, core_hash


def _sort_buckets(rows: Iterator[tuple], *, window: int, core: int) -> Iterator[tuple]:
    """Yield repeated spans (non-null ``end``) and the subsegments of salted buckets (null ``end``)."""
    for (_, _, num_parts), bucket_rows in groupby(rows, itemgetter(0, 1, 2)):
        segments_by_core = defaultdict(list)
        for segment in (_Segment(*row[3:]) for row in bucket_rows):
            segments_by_core[segment.data[segment.lead : segment.lead + core]].append(
                segment
            )
        for segments in segments_by_core.values():
            distinct = {}
            for segment, span in zip(
                segments, _find_repeated_ranges(segments, window, core)
            ):
                if span and not segment.settled:
                    yield segment.doc, segment.start + span[0], segment.start + span[
                        1
                    ], None, None, None, None
                if num_parts > 1:
                    settled = segment.settled or span == (0, len(segment.data))
                    distinct[segment.lead, segment.data] = segment._replace(
                        settled=settled
                    )
            for segment in distinct.values():
                yield from _split_segment(
                    segment, window, _next_core_length(window, core)
                )


def _filter_candidate_segments(segments: DataFrame, bucket_size: int) -> DataFrame:
    """Keep buckets with multiple segments that are not all settled, and add each bucket's salt count as ``parts``."""
    bucket_stats = segments.groupBy("core").agg(
        count("*").alias("weight"), every("settled").alias("settled")
    )
    candidates = store(
        bucket_stats.filter((col("weight") > 1) & ~col("settled")).select(
            "core", "weight"
        )
    )
    part_counts = candidates.select(
        "core", ceil(col("weight") / bucket_size).alias("parts")
    )
    return salted_join(
        segments, part_counts, ["core"], spread_by=["doc", "start"], weights=candidates
    )


def _with_segment_bytes(offsets: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes of each segment in ``offsets`` as ``data``, shuffling each text only once."""

    def extract_segments(data: Column) -> Column:
        return transform(
            "places",
            lambda seg: seg.withField(
                "data", substring(data, seg["start"] + 1, seg["end"] - seg["start"])
            ),
        )

    doc_offsets = offsets.groupBy("doc").agg(
        collect_set(struct(*offsets.drop("doc").columns)).alias("places")
    )
    return texts.join(doc_offsets.hint("merge"), "doc").select(
        "doc", inline(let(col("data"), extract_segments))
    )


def find_repeated_spans(
    docs: DataFrame, *, min_length: int = 400, bucket_size: int = 1024
) -> DataFrame:
    """Return byte ranges (``doc``, ``start``, ``end``) whose union is exactly the repeated windows. They may overlap.

    ``bucket_size`` is the approximate maximum number of segments sorted at once. It does not affect the result.
    """
    if not 1 <= min_length <= _WINDOWS_PER_CHUNK or bucket_size < 2:
        raise ValueError(
            f"min_length must be from 1 to {_WINDOWS_PER_CHUNK}, and bucket_size at least 2"
        )
    core = 1 << max(min_length.bit_length() - 3, 0)
    texts = docs.select(doc_key(), text_bytes().alias("data"))
    chunk_schema = f"doc {KEY_TYPE}, {_SPANS_FIELD}, start array<int>, end array<int>, lead array<int>, core array<long>"
    chunks = store(
        map_rows(
            texts,
            partial(_segment_document, window=min_length, core=core),
            chunk_schema,
        )
    )
    span_dfs = [chunks.select("doc", inline("spans"))]
    offsets = chunks.select("doc", inline(arrays_zip("start", "end", "lead", "core")))
    segments = _with_segment_bytes(
        _filter_candidate_segments(
            offsets.withColumn("settled", lit(False)), bucket_size
        ),
        texts,
    )
    while True:
        salt = pmod(xxhash64("doc", "start", lit(len(span_dfs))), "parts").alias("part")
        buckets = segments.select("core", salt, "parts", *_Segment._fields).repartition(
            "core", "part"
        )
        schema = f"doc {KEY_TYPE}, start int, end int, lead int, settled boolean, data binary, core long"
        sort_fn = partial(_sort_buckets, window=min_length, core=core)
        results = store(
            map_partitions(
                buckets.sortWithinPartitions("core", "part", "doc", "start"),
                sort_fn,
                schema,
            )
        )
        span_dfs.append(
            results.filter(col("end").isNotNull()).select("doc", "start", "end")
        )
        subsegments = results.filter(col("end").isNull())
        if subsegments.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        segments = _filter_candidate_segments(subsegments, bucket_size)
        core = _next_core_length(min_length, core)


def _remove_spans(
    identifier: int | None,
    data: bytes,
    starts: list[int] | None,
    ends: list[int] | None,
) -> Iterator[tuple]:
    spans = _merge_spans(zip(starts or (), ends or ()))
    gaps = pairwise([(0, 0), *spans, (len(data), len(data))])
    yield identifier, len(data), spans, b"".join(
        data[start:end] for (_, start), (end, _) in gaps
    )


def remove_repeated_substrings(
    docs: DataFrame, *, min_length: int = 400, bucket_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end exclusive)
    and the ``remaining`` bytes, which may begin or end inside a multi-byte character. All occurrences are removed,
    including overlapping ones and those within a single text. Matches never cross document boundaries.
    Null text is treated as empty, duplicate rows count as repeats, and null ids are passed through.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    spans = find_repeated_spans(docs, min_length=min_length, bucket_size=bucket_size)
    doc_spans = store(
        spans.groupBy("doc").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    texts = docs.select(doc_key(), text_bytes().alias("data"))
    # Most texts have no repeats, so the Bloom filter lets them skip both the shuffle and the Python worker.
    is_candidate = build_bloom_filter_condition(
        texts, doc_spans.select("doc"), doc_spans.count()
    )
    candidates = texts.filter(is_candidate).join(doc_spans.hint("merge"), "doc", "left")
    schema = f"doc_id long, n_bytes long, {_SPANS_FIELD}, remaining binary"
    deduplicated = map_rows(
        candidates.select("doc.doc_id", "data", "spans.start", "spans.end"),
        _remove_spans,
        schema,
    )
    return deduplicated.union(
        texts.filter(~is_candidate).select(
            "doc.doc_id", octet_length("data"), array(), "data"
        )
    )
