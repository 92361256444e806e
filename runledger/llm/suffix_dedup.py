"""Exact substring deduplication across documents, using per-shard suffix arrays.

A window is any ``min_bytes`` consecutive bytes of a document. A corpus-wide suffix array is not
needed as long as equal windows are routed to the same shard:

1. Equal windows have the same anchor (minimizer): the short substring with the smallest hash. Each
   section of the corpus emits its distinct anchors, which are aggregated to find those that occur
   in more than one document.
2. Each shared anchor is assigned a home block, one of the blocks that contain it. The anchors of a
   duplicated passage share a home block, so the passage is shuffled in one piece. Text without a
   shared anchor is not sent to any shard.
3. A shard holds the passages of one home block. Its Burrows-Wheeler transform gives the intervals
   of equal windows, and a window is a duplicate if its interval contains a smaller ``doc_id``.
4. To handle skew, the shard of a frequent anchor is split into parts. The first occurrences in each
   part are then compared in further rounds, with one shard per distinct window.

Hashes are only used for partitioning. Windows are compared by their bytes, so the result is exact.
The full text is shuffled once, by section, and the three steps that need it reuse that shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from runledger.llm.batches import (
    Batches,
    to_binary_array,
    flatten_strings,
    sizes_to_offsets,
    run_bounds,
    expand_ranges,
    hash_strings,
    rebatch_by_group,
)
from runledger.llm.burrows_wheeler import lcp_interval_ids
from runledger.llm.frames import doc_id
from runledger.llm.sections import (
    HASH_MULTIPLIER,
    SECTION_BYTES,
    group_one_key_per_task,
    plan_sections,
    pack_by_bucket,
    short_keys,
    unpacked,
)
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BYTES = 50
_ANCHOR_BYTES = 24
_BLOCK_BYTES = 4096
# Chunk sizes for hashing and sorting, small enough to fit in the CPU cache.
_HASH_BYTES, _SORT_BYTES = 1 << 15, 1 << 18

_ANCHOR_STATS_SCHEMA = (
    "section int, bucket int, keys binary, blocks binary, weights binary, shared binary"
)
_SHARD_ASSIGNMENTS_SCHEMA = (
    "section int, bucket int, keys binary, homes binary, parts binary"
)
# Each row is a passage awaiting comparison or, if its text is null, a confirmed duplicate span. In
# both cases ``starts`` lists the offsets at which it occurs in one document.
_PASSAGES_SCHEMA = """shard long, part long, parts long, doc_id long, row long, starts array<long>,
    length long, text binary"""
_RESULT_SCHEMA = """doc_id long, kept binary, n_bytes long, n_removed long,
    spans array<struct<start: long, stop: long>>"""


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They bound per-task memory and never affect the result.

    A section holds about ``section_bytes`` of text. A shard holds about ``anchor_copies`` windows'
    worth of text per anchor. The parts of a split shard are merged ``fan_in`` at a time.
    """

    section_bytes: int = SECTION_BYTES
    anchor_copies: int = 512
    fan_in: int = 1 << 18


def remove_duplicate_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches are found in the original input and never cross
    document boundaries. Returns one row per input row with ``doc_id``, the ``kept`` bytes,
    ``n_bytes``, ``n_removed`` and the maximal removed ``spans`` as byte offsets. A span boundary
    may fall inside a multi-byte character.

    Null text is treated as empty. Repeats within a single document are kept. Rows with a null id
    are passed through and never matched against, and rows that share an id are not deduplicated
    against each other. Texts of any length are split into blocks, but each must fit in a task.
    """
    if (
        min(
            min_bytes,
            sharding.section_bytes,
            sharding.anchor_copies,
            sharding.fan_in - 1,
        )
        < 1
    ):
        raise ValueError("sizes must be positive, and fan_in at least 2")
    text_bytes = coalesce(col("text").cast("string").cast("binary"), lit(b""))
    texts_df = docs.select(doc_id(), text_bytes.alias("text"))
    total_bytes, num_sections = plan_sections(texts_df, sharding.section_bytes)
    section = pmod("row", lit(num_sections)).cast("int")

    def group_by_section(df: DataFrame) -> GroupedData:
        return group_one_key_per_task(df, "section", num_sections)

    def group_corpus() -> GroupedData:
        keyed_df = texts_df.filter("doc_id IS NOT NULL").withColumn(
            "row", xxhash64("doc_id", "text")
        )
        return group_by_section(keyed_df.withColumn("section", section))

    def compute_stats(texts: pa.Table) -> pa.Table:
        return _compute_anchor_stats(texts, _AnchorRuns(texts, min_bytes, num_sections))

    def assign_shards(anchor_stats: pa.Table) -> pa.Table:
        return _assign_shards(anchor_stats, sharding.anchor_copies)

    def extract_passages(texts: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(
            texts, _AnchorRuns(texts, min_bytes, num_sections), assignments
        )

    def find_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _find_duplicates_in_shards(batches, min_bytes, sharding.fan_in)

    stats_df = group_corpus().applyInArrow(compute_stats, _ANCHOR_STATS_SCHEMA)
    assignments_df = group_one_key_per_task(
        stats_df, "bucket", num_sections
    ).applyInArrow(assign_shards, _SHARD_ASSIGNMENTS_SCHEMA)
    passages_df = (
        group_corpus()
        .cogroup(group_by_section(assignments_df))
        .applyInArrow(extract_passages, _PASSAGES_SCHEMA)
    )
    max_parts = int(_compute_partition_counts(total_bytes, sharding.anchor_copies))
    while max_parts:
        passages_df = (
            passages_df.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(find_duplicates, _PASSAGES_SCHEMA)
        )
        max_parts = -(-max_parts // sharding.fan_in) if max_parts > 1 else 0
    spans_df = passages_df.selectExpr(
        "doc_id", "row", "explode(starts) AS start", "length"
    )
    spans_df = spans_df.withColumn("section", section)
    null_id_df = texts_df.filter("doc_id IS NULL").selectExpr(
        "*", "length(text)", "0", "array()"
    )
    return (
        group_corpus()
        .cogroup(group_by_section(spans_df))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
        .union(null_id_df)
    )


class _AnchorRuns:
    """A section's windows, grouped into consecutive runs that share a block and an anchor.

    For each run, ``starts`` and ``stops`` delimit its window start offsets in ``data``, ``rows`` is
    its document's row index, ``blocks`` is its block hash and ``keys`` is its anchor's key from
    ``short_keys``.
    """

    def __init__(self, texts: pa.Table, size: int, buckets: int) -> None:
        self.size = size
        self.data, self.offsets = flatten_strings(texts["text"])
        doc_starts = self.offsets[:-1]
        start_limits = np.maximum(self.offsets[1:] - size + 1, doc_starts)
        block_counts = -((doc_starts - start_limits) // _BLOCK_BYTES)
        block_numbers = expand_ranges(np.zeros_like(block_counts), block_counts)
        block_rows = np.repeat(np.arange(len(texts)), block_counts)
        block_starts = doc_starts[block_rows] + block_numbers * _BLOCK_BYTES

        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[block_starts] = is_boundary[start_limits] = True
        anchors = []
        for offset in range(0, len(is_boundary), _HASH_BYTES):
            chunk_mask = is_boundary[offset : offset + _HASH_BYTES]
            min_hashes = _compute_anchors(
                self.data[offset : offset + len(chunk_mask) + size],
                len(chunk_mask),
                size,
            )
            chunk_mask[0] = True
            chunk_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(min_hashes[chunk_mask])
        bounds = np.flatnonzero(is_boundary)
        block_idx = np.searchsorted(block_starts, bounds[:-1], "right") - 1
        valid_idx = np.flatnonzero(
            bounds[:-1] < np.append(start_limits[block_rows], 0)[block_idx]
        )

        self.starts = bounds[valid_idx]
        self.stops = bounds[valid_idx + 1]
        self.rows = block_rows[block_idx[valid_idx]]
        block_hashes = (texts["row"].to_numpy()[block_rows] + block_numbers).view(
            np.uint64
        ) * HASH_MULTIPLIER >> 32
        self.blocks = block_hashes.astype(np.uint32)[block_idx[valid_idx]]
        self.keys = short_keys(np.concatenate(anchors)[valid_idx], buckets)


def _compute_anchors(data: np.ndarray, num_windows: int, size: int) -> np.ndarray:
    """Return the minimum substring hash for each of the first ``num_windows`` windows."""
    anchor_length = min(_ANCHOR_BYTES, size)
    num_candidates = size - anchor_length + 1
    padded = np.zeros(num_windows + size + 8, np.uint8)
    padded[: len(data)] = data
    words = np.ndarray(num_windows + size, "<u8", padded, strides=(1,)).copy()
    hashes = np.zeros(num_windows + num_candidates - 1, np.uint64)
    for offset in range(0, anchor_length, 8):
        hashes += words[offset : offset + len(hashes)] << 8 * max(
            offset + 8 - anchor_length, 0
        )
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _compute_anchor_stats(texts: pa.Table, runs: _AnchorRuns) -> pa.Table:
    """Return each anchor's minimum block hash, text volume and whether multiple documents have it."""
    order = np.argsort(runs.keys)
    group_starts = run_bounds(runs.keys[order])[:-1]

    def reduce_by_anchor(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[order], group_starts)

    keys = runs.keys[order[group_starts]]
    return pack_by_bucket(
        np.full(len(keys), texts["section"][0].as_py()),
        keys >> 32,
        keys=keys,
        blocks=reduce_by_anchor(np.minimum, runs.blocks),
        weights=reduce_by_anchor(np.add, -((runs.starts - runs.stops) // runs.size)),
        shared=reduce_by_anchor(np.minimum, runs.rows)
        != reduce_by_anchor(np.maximum, runs.rows),
    )


def _assign_shards(anchor_stats: pa.Table, anchor_copies: int) -> pa.Table:
    """Assign a home block and a number of parts to each shared anchor in a bucket."""
    sections, buckets, keys, blocks, weights, is_shared = unpacked(anchor_stats)
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    anchor_ids = np.empty(len(keys), np.int32)
    anchor_ids[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    shared_idx = np.flatnonzero((np.diff(bounds) > 1)[anchor_ids] | (is_shared > 0))
    home_blocks = np.minimum.reduceat(blocks[order], bounds[:-1])[
        anchor_ids[shared_idx]
    ]
    weights = np.add.reduceat(weights[order], bounds[:-1])[anchor_ids[shared_idx]]
    part_counts = _compute_partition_counts(weights, anchor_copies)
    return pack_by_bucket(
        sections[shared_idx],
        buckets[shared_idx],
        keys=keys[shared_idx],
        homes=home_blocks,
        parts=part_counts,
    )


def _compute_partition_counts(
    weights: np.ndarray | int, anchor_copies: int
) -> np.ndarray:
    """Return power-of-two part counts, so adjacent anchors of similar weight stay co-located."""
    return 2 ** np.ceil(np.log2(np.clip(weights / anchor_copies, 1, 1 << 31))).astype(
        np.int64
    )


def _extract_passages(
    texts: pa.Table, runs: _AnchorRuns, assignments: pa.Table
) -> pa.Table:
    """Extract the text of runs with a shared anchor, merging adjacent runs in the same shard."""
    _, buckets, keys, home_blocks, part_counts = (
        column.astype(np.int64) for column in unpacked(assignments)
    )
    assignment_idx = pc.index_in(runs.keys, pa.array(buckets << 32 | keys)).fill_null(
        -1
    )
    shared_idx = np.flatnonzero(assignment_idx.to_numpy() >= 0)
    home_blocks, part_counts = (
        column[assignment_idx.to_numpy()[shared_idx]]
        for column in (home_blocks, part_counts)
    )
    part_ids = runs.blocks[shared_idx] % part_counts
    shards = home_blocks << 32 | part_counts + part_ids

    gaps = shared_idx - np.arange(len(shared_idx))
    bounds = run_bounds(shards, gaps, runs.rows[shared_idx], runs.blocks[shared_idx])
    first, last = bounds[:-1], bounds[1:] - 1
    rows = runs.rows[shared_idx[first]]
    starts = runs.starts[shared_idx[first]]
    stops = runs.stops[shared_idx[last]] + runs.size - 1
    return pa.table(
        {"shard": shards[first], "part": part_ids[first], "parts": part_counts[first]}
        | {name: texts[name].take(rows) for name in ("doc_id", "row")}
        | {
            "starts": pa.ListArray.from_arrays(
                np.arange(len(bounds)), starts - runs.offsets[rows]
            )
        }
        | {"length": stops - starts, "text": _slice_bytes(runs.data, starts, stops)}
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(stops - starts)
    chunk_bounds = pairwise(run_bounds(offsets[:-1] // _SORT_BYTES))
    chunks = [
        data[expand_ranges(starts[lo:hi], stops[lo:hi])] for lo, hi in chunk_bounds
    ]
    return to_binary_array(np.concatenate([data[:0], *chunks]), offsets)


def _find_duplicates_in_shards(
    batches: Batches, size: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    """Find the duplicate spans in each shard, passing through spans from earlier rounds.

    Small shards are batched into one transform. This is safe because any two equal windows may be
    compared, regardless of their shard.
    """
    for batch, _ in rebatch_by_group(batches, ["shard"]):
        yield batch.filter(batch["text"].is_null())
        passages = batch.filter(batch["text"].is_valid())
        shard_bounds = run_bounds(passages["shard"].to_numpy())
        shard_offsets = flatten_strings(passages["text"])[1][shard_bounds[:-1]]
        for start, stop in pairwise(
            shard_bounds[run_bounds(shard_offsets // _SORT_BYTES)]
        ):
            yield from _find_duplicate_spans(passages[start:stop], size, fan_in)


def _find_duplicate_spans(
    passages: pa.RecordBatch, size: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of complete shards, then the windows to compare across parts."""
    encoded = passages["text"].dictionary_encode()
    text_codes, (data, offsets) = encoded.indices.to_numpy(), flatten_strings(
        encoded.dictionary
    )
    doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    min_ranks = np.full(len(offsets) - 1, len(passages), np.int32)
    np.minimum.at(min_ranks, text_codes, doc_ranks)
    min_ranks = np.repeat(min_ranks, np.diff(offsets))
    # Windows that cross into the next passage are invalid and must not count as first occurrences.
    min_ranks[expand_ranges(offsets[1:] - size + 1, offsets[1:])] = len(passages)
    intervals = lcp_interval_ids(data, size)
    interval_min_ranks = np.full_like(min_ranks, len(passages))
    np.minimum.at(interval_min_ranks, intervals, min_ranks)

    text_starts = offsets[text_codes]
    start_limits = offsets[text_codes + 1] - size + 1
    positions = expand_ranges(text_starts, start_limits)
    rows = np.repeat(np.arange(len(passages)), start_limits - text_starts)
    is_duplicate = interval_min_ranks[intervals][positions] < doc_ranks[rows]
    part_ids, part_counts, row_hashes = (
        passages[name].to_numpy() for name in ("part", "parts", "row")
    )
    merged_parts = {"part": part_ids // fan_in, "parts": -(-part_counts // fan_in)}

    def build_batch(
        window_idx: np.ndarray, bounds: np.ndarray, shard_key: np.ndarray, **columns
    ) -> pa.RecordBatch:
        base_starts = passages["starts"].take(rows[window_idx])
        group_rows = rows[window_idx[bounds[:-1]]]
        shifts = np.repeat(
            positions[window_idx] - text_starts[rows[window_idx]],
            base_starts.value_lengths(),
        )
        starts = pa.ListArray.from_arrays(
            base_starts.offsets.take(bounds), base_starts.values.to_numpy() + shifts
        )
        return pa.record_batch(
            {"shard": shard_key + merged_parts["part"][group_rows]}
            | {name: values[group_rows] for name, values in merged_parts.items()}
            | {name: passages[name].take(group_rows) for name in ("doc_id", "row")}
            | {"starts": starts, **columns}
        )

    runs = run_bounds(rows, is_duplicate)
    span_idx = runs[:-1][is_duplicate[runs[:-1]]]
    lengths = np.diff(runs)[is_duplicate[runs[:-1]]] + size - 1
    null_text = pa.nulls(len(span_idx), "binary")
    yield build_batch(
        span_idx,
        np.arange(len(span_idx) + 1),
        row_hashes[rows[span_idx]],
        length=lengths,
        text=null_text,
    )

    # Forward each unresolved window once per document, however often it occurs there.
    unresolved_idx = np.flatnonzero(~is_duplicate & (part_counts > 1)[rows])
    group_keys = [
        column[rows[unresolved_idx]] for column in (row_hashes, *merged_parts.values())
    ]
    group_keys = np.array([intervals[positions[unresolved_idx]], *group_keys])
    order = np.lexsort(group_keys)
    unresolved_idx, bounds = unresolved_idx[order], run_bounds(*group_keys[:, order])
    starts = positions[unresolved_idx[bounds[:-1]]]
    windows = _slice_bytes(data, starts, starts + size)
    lengths = np.full(len(starts), size)
    yield build_batch(
        unresolved_idx,
        bounds,
        hash_strings(windows).view(int),
        length=lengths,
        text=windows,
    )


def _remove_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove ``spans`` from a section's documents, merging adjacent and overlapping spans."""
    data, offsets = flatten_strings(texts["text"])
    row_lookup = texts.select(["doc_id", "row"]).append_column(
        "place", [np.arange(len(texts))]
    )
    spans = spans.join(
        row_lookup, ["doc_id", "row"], join_type="inner", use_threads=False
    )
    spans = spans.sort_by([("place", "ascending"), ("start", "ascending")])
    rows, starts, lengths = (
        spans[name].to_numpy() for name in ("place", "start", "length")
    )
    starts = starts + offsets[rows]
    max_stops = np.maximum.accumulate(starts + lengths)
    runs = run_bounds(rows, np.cumsum(starts > np.roll(max_stops, 1)))
    rows = rows[runs[:-1]]
    starts = starts[runs[:-1]]
    stops = max_stops[runs[1:] - 1]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    removed_before = sizes_to_offsets(stops - starts)[span_offsets]
    span_bounds = [starts - offsets[rows], stops - offsets[rows]]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "kept": to_binary_array(kept_bytes, offsets - removed_before),
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_before),
            "spans": pa.ListArray.from_arrays(
                span_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "stop"])
            ),
        }
    )
