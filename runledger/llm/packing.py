"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens is in size class
``k``, and each sequence of that class holds exactly ``k`` pieces. A piece's rank within its class
therefore determines its sequence, so workers can fill sequences without exchanging piece lengths.

Standard harmonic packing wastes up to half of a sequence. To reduce this, a document that would
leave too much of its slot unused is split so that the leading piece fills a smaller slot exactly.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from runledger.llm.batches import Batches, cache_per_worker, slice_text_batches
from runledger.llm.frames import select_texts
from runledger.llm.tokenising import make_text_encoder
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_CAPACITY = 4096
MAX_WASTE_RATIO = 0.02
MIN_SHARDS, SHARD_PIECES = 1024, 50_000
ID_BYTES = 4
_MIN_SPLIT_LENGTH = 16
_SHARD_KEY = ["class", "shard"]
# Pieces that tie on these columns have equal length, so tie-breaking does not affect other pieces.
_SORT_COLUMNS = ["doc_id", "start", "length"]
_NUMERIC_FIELDS = dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
_PIECE_SCHEMA = pa.schema(_NUMERIC_FIELDS | {"ids": pa.binary()})


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise, split and pack documents into one row per sequence (see ``build_sequences``)."""
    pieces = split_documents(docs, tokenizer_file, eos_id, capacity)
    return build_sequences(assign_sequences(pieces, capacity), capacity, pad_id)


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    slack: float = MAX_WASTE_RATIO,
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split the ids into pieces that fit their size class.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian 32-bit integers). A document wastes at most ``slack`` times its length in slot
    space, so a higher ``slack`` means fewer splits. Splitting to fit a slot never leaves a remainder
    of fewer than 16 tokens. Null or empty text yields only ``eos_id``. All rows are packed,
    including duplicates and rows with a null id.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive and slack not negative")
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    get_encoder = cache_per_worker(
        spark, lambda: make_text_encoder(Tokenizer.from_str(tokenizer_json.value))
    )

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded = get_encoder()(batch["text"])
            token_counts = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype("<u4"),
                np.cumsum(token_counts),
                eos_id,
            )
            pieces, offset = [], 0
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), (token_counts + 1).tolist()
            ):
                for start, length in _split_ranges(doc_tokens, capacity, slack):
                    pieces.append(
                        (
                            doc_id,
                            start,
                            length,
                            doc_tokens,
                            ids[offset : offset + length].tobytes(),
                        )
                    )
                    offset += length
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_texts(docs).mapInArrow(split_batches, schema)


def assign_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, shards: int | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to ``split_documents`` output.

    To avoid skew, each size class is hash-partitioned into ``shards`` shards; the default scales
    with the piece count. Each shard ranks its pieces independently, offset by the cumulative count
    of the preceding shards. A class has at most one partial sequence, and these are merged using
    first-fit decreasing. The result is independent of input partitioning, and duplicate rows get
    distinct positions.

    Offsets in sequences that span shards are computed from lengths alone, so token ids are shuffled
    only once.
    """
    columns = pieces.columns
    pieces = materialize(pieces, "pieces")
    shards = shards or max(MIN_SHARDS, pieces.count() // SHARD_PIECES)
    sharded = pieces.withColumns(
        {
            "class": expr(f"{capacity} DIV length"),
            "shard": pmod(xxhash64("doc_id", "start", "doc_tokens"), lit(shards)),
        }
    )
    shard_counts = materialize(sharded.groupBy(*_SHARD_KEY).count(), "class-counts")
    class_counts = dict(shard_counts.groupBy("class").sum("count").collect())
    running_count = F.sum("count").over(Window.partitionBy("class").orderBy("shard"))
    rank_offsets = shard_counts.withColumn("before", running_count - col("count"))

    # Only a shard's first and last bins can share a sequence with pieces from other shards.
    binned_lengths = _assign_bins(
        sharded.select(*_SHARD_KEY, *_SORT_COLUMNS), rank_offsets, _SORT_COLUMNS
    )
    boundary_bins = binned_lengths.filter(
        "bin IN (before DIV class, (before + count - 1) DIV class)"
    )
    boundary_bins = boundary_bins.groupBy(*_SHARD_KEY, "before", "bin").agg(
        F.sum("length").alias("load")
    )
    boundary_bins = materialize(boundary_bins, "edge-bins")

    # There are at most 2 * sqrt(capacity) classes, so per-class results are safe to collect.
    full_bin_counts = {k: count // k for k, count in sorted(class_counts.items())}
    is_partial_bin = col("bin") == _lookup_by_class(full_bin_counts)
    partial_loads = boundary_bins.filter(is_partial_bin).groupBy("class").sum("load")
    merged_bins = _first_fit(dict(partial_loads.collect()), capacity)
    first_sequence_ids = dict(
        zip(full_bin_counts, np.cumsum([0, *full_bin_counts.values()]).tolist())
    )
    sequence_id = when(
        is_partial_bin, sum(full_bin_counts.values()) + _lookup_by_class(merged_bins)
    )
    sequence_id = sequence_id.otherwise(
        _lookup_by_class(first_sequence_ids) + col("bin")
    )

    bin_offset = F.sum("load").over(
        Window.partitionBy(sequence_id).orderBy(*_SHARD_KEY)
    ) - col("load")
    bin_offset_map = map_from_entries(collect_list(struct("bin", "filled"))).alias(
        "taken"
    )
    shard_offsets = (
        boundary_bins.withColumn("filled", bin_offset)
        .groupBy(*_SHARD_KEY, "before")
        .agg(bin_offset_map)
    )
    running_length = F.sum("length").over(
        Window.partitionBy(*_SHARD_KEY, "bin").orderBy("place")
    )
    offset = expr("coalesce(taken[bin], 0)") + running_length - col("length")
    binned_pieces = _assign_bins(
        sharded, shard_offsets, list(dict.fromkeys([*_SORT_COLUMNS, *columns]))
    )
    return binned_pieces.select(
        *columns, sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def build_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


def _split_ranges(
    doc_tokens: int, capacity: int, slack: float
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < doc_tokens:
        length = min(doc_tokens - start, capacity)
        unused = capacity // (capacity // length) - length
        if unused > slack * doc_tokens and length >= 2 * _MIN_SPLIT_LENGTH:
            length = capacity // (capacity // (length - _MIN_SPLIT_LENGTH + 1) + 1)
        yield start, length
        start += length


def _assign_bins(
    sharded: DataFrame, shard_offsets: DataFrame, sort_columns: list[str]
) -> DataFrame:
    """Add each piece's rank within its shard (``place``) and its ``bin`` index within its class."""
    rank = row_number().over(Window.partitionBy(*_SHARD_KEY).orderBy(*sort_columns))
    ranked = sharded.join(shard_offsets, _SHARD_KEY).withColumn("place", rank)
    return ranked.withColumn("bin", expr("(before + place - 1) DIV class"))


def _first_fit(loads: dict[int, int], capacity: int) -> dict[int, int]:
    """Map each class's partial bin to a shared sequence index using first-fit decreasing."""
    remaining = [capacity] * len(loads)
    assignments = {}
    for k in sorted(loads, key=lambda k: (-loads[k], k)):
        assignments[k] = next(i for i, free in enumerate(remaining) if free >= loads[k])
        remaining[assignments[k]] -= loads[k]
    return assignments


def _lookup_by_class(values: dict[int, int]) -> Column:
    entries = ", ".join(f"{k}L, {value}L" for k, value in values.items())
    return expr(f"CAST(map({entries}) AS MAP<BIGINT, BIGINT>)[class]")
