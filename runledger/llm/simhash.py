"""Near-duplicate detection with SimHash, using a self-join of binary tries.

Fingerprints within Hamming distance ``d`` agree on one of ``d + 1`` blocks. There is therefore one
trie per block, with that block's bits first, and at the end of the block each node only needs to
be joined with itself. From there node pairs are expanded level by level and pruned once their
distance exceeds ``d``. Spark expands a pair while it has too many keys for one task; a single task
then traverses it down to the leaves.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from runledger.llm.batches import (
    Batches,
    run_bounds,
    slice_text_batches,
    rebatch_by_group,
)
from runledger.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from runledger.llm.frames import doc_id, select_texts
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_KEYS_PER_TASK = 1_000_000
# A pair of trie nodes is identified by the smaller of the two prefixes and their XOR.
_NODE_PAIR_KEY = ["trie", "depth", "prefix", "difference"]
_LEVEL_BITS = 4
_FRONTIER_PAIRS = 1 << 16


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each input row.

    A bit is set if it is set in over half the XXH64 hashes of the text's word shingles, after ASCII
    lowercasing. A text shorter than ``shingle_words`` is one shingle; a null text or one without
    words has fingerprint zero.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    task_keys: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Identical
    fingerprints are deduplicated to one key before the join. ``task_keys`` limits the keys per node
    pair in a task and does not affect the result. Rows that share an id count as one document. A
    row with a null id creates no links and has a null component.
    """
    if not 0 <= max_distance < 32 or task_keys < 2:
        raise ValueError("max_distance must be 0 to 31, and task_keys at least 2")
    fingerprints = materialize(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    leaves = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    leaves = materialize(leaves, "leaves")

    pairs = _small_node_pairs(leaves, max_distance, task_keys).repartition(
        *_NODE_PAIR_KEY
    )
    pairs = pairs.sortWithinPartitions(*_NODE_PAIR_KEY, "key")
    edges = pairs.mapInArrow(partial(_join_subtries, budget=max_distance), EDGE_SCHEMA)
    roots = connected_components(materialize(edges, "edges"))

    clusters = leaves.join(roots, "node", "left")
    clusters = clusters.select("fingerprint", coalesce("root", "node").alias("root"))
    component_id = when(isnotnull("doc_id"), col("root"))
    return fingerprints.join(clusters, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and near-duplicate ``component_id`` of each row."""
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Rows that share an id count as one document, and the row whose text sorts first is kept. Rows
    with a null id are always kept.
    """
    grouped = (
        near_duplicates(docs, shingle_words, max_distance).dropna().groupBy("doc_id")
    )
    duplicates = grouped.agg(
        expr("min(component_id) = doc_id AS leads"), count("*").alias("rows")
    )
    duplicates = materialize(duplicates.filter("rows > 1 OR NOT leads"), "near-copies")
    rows = docs.select(doc_id(), struct("*").alias("row"))
    deduplicated = rows.join(duplicates, "doc_id", "left_anti")
    if not duplicates.filter("leads").isEmpty():
        shared_id_rows = rows.join(duplicates.filter("leads"), "doc_id", "left_semi")
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduplicated = deduplicated.union(
            shared_id_rows.withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
    return deduplicated.select("row.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _small_node_pairs(leaves: DataFrame, budget: int, task_keys: int) -> DataFrame:
    """Return the keys under each node pair that is within distance ``budget`` and fits a task."""
    depth = 64 // (budget + 1)
    fingerprint = col("fingerprint")
    rotations = [
        shiftleft(fingerprint, start).bitwiseOR(
            shiftrightunsigned(fingerprint, 64 - start)
        )
        for start in range(0, depth * (budget + 1), depth)
    ]
    rows = leaves.select("node", posexplode(array(*rotations)).alias("trie", "key"))
    rows = _key_by_node_pair(rows, depth, lit(0).cast("long"))
    small_pair_dfs = []
    while True:
        pair_sizes = rows.groupBy(_NODE_PAIR_KEY).agg(
            count("*").alias("keys"), (F.min("own") != F.max("own")).alias("both_exist")
        )
        large_pairs = materialize(
            pair_sizes.filter(col("keys") > task_keys), "large-nodes"
        )
        if large_pairs.isEmpty():
            return reduce(DataFrame.unionByName, small_pair_dfs, rows)
        small_pair_dfs.append(rows.join(large_pairs, _NODE_PAIR_KEY, "left_anti"))
        rows = rows.join(
            large_pairs.filter("difference = 0 OR both_exist"),
            _NODE_PAIR_KEY,
            "left_semi",
        )

        step = min(_LEVEL_BITS, 64 - depth)
        depth += step
        rows = rows.withColumn("turn", explode(sequence(lit(0), lit(2**step - 1))))
        rows = _key_by_node_pair(
            rows, depth, shiftleft("difference", step).bitwiseOR(col("turn"))
        )
        rows = materialize(rows.filter(bit_count("difference") <= budget), "node-pairs")


def _key_by_node_pair(rows: DataFrame, depth: int, difference: Column) -> DataFrame:
    key_prefix = shiftrightunsigned("key", 64 - depth)
    return rows.select(
        "trie",
        lit(depth).alias("depth"),
        least(key_prefix, key_prefix.bitwiseXOR(difference)).alias("prefix"),
        difference.alias("difference"),
        key_prefix.alias("own"),
        "key",
        "node",
    )


def _join_subtries(batches: Batches, budget: int) -> Iterator[pa.RecordBatch]:
    for rows, pair_bounds in rebatch_by_group(batches, _NODE_PAIR_KEY):
        pair_ids = np.repeat(np.arange(len(pair_bounds) - 1), np.diff(pair_bounds))
        node_bounds = run_bounds(pair_ids, rows["own"].to_numpy())
        tries = _PatriciaTries(rows["key"].to_numpy().view(np.uint64), node_bounds)
        first_node = np.searchsorted(node_bounds, pair_bounds)
        union_find = UnionFind(rows["node"].to_numpy())
        for left_rows, right_rows in tries.join(
            first_node[:-1], first_node[1:] - 1, budget
        ):
            union_find.link(left_rows, right_rows)
        yield union_find.edges()


class _PatriciaTries:
    """Path-compressed binary tries over runs of sorted keys; node ``i`` is the root of run ``i``.

    Each node stores the ``row`` and ``key`` of its first leaf, the ``prefix`` mask of the bits that
    all its leaves share, and the index of its left ``child``. The right child is at ``child + 1``.
    """

    def __init__(self, keys: np.ndarray, bounds: np.ndarray) -> None:
        first, last = bounds[:-1], bounds[1:] - 1
        levels, num_nodes = [], 0
        while len(first):
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            num_nodes += len(first)
            levels.append(
                (first, ~suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )

            first = first[is_internal]
            last = last[is_internal]
            max_left_key = keys[first] | suffix_mask[is_internal] >> 1
            left, right = first, last
            while (right - left > 1).any():
                middle = (left + right) // 2
                goes_left = keys[middle] <= max_left_key
                left = np.where(goes_left, middle, left)
                right = np.where(goes_left, right, middle)
            first = np.ravel([first, right], "F")
            last = np.ravel([left, last], "F")
        self.row, self.prefix, self.child = map(np.concatenate, zip(*levels))
        self.key = keys[self.row]

    def join(
        self, left: np.ndarray, right: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of the leaf pairs under these node pairs within distance ``budget``."""
        frontiers = [(left, right)]
        while frontiers:
            a, b = frontiers.pop()
            differing_bits = (
                (self.key[a] ^ self.key[b]) & self.prefix[a] & self.prefix[b]
            )
            within_budget = np.bitwise_count(differing_bits) <= budget
            a, b = a[within_budget], b[within_budget]
            a_is_shallower = self.prefix[a] <= self.prefix[b]
            a, b = np.where(a_is_shallower, a, b), np.where(a_is_shallower, b, a)
            is_leaf = ~self.prefix[a] == 0
            is_self_pair = a == b
            yield self.row[a[is_leaf & ~is_self_pair]], self.row[
                b[is_leaf & ~is_self_pair]
            ]

            self_child = self.child[a[~is_leaf & is_self_pair]]
            is_cross_pair = ~is_leaf & ~is_self_pair
            cross_child = self.child[a[is_cross_pair]]
            other = b[is_cross_pair]
            a = np.concatenate(
                [self_child, self_child, self_child + 1, cross_child, cross_child + 1]
            )
            b = np.concatenate(
                [self_child, self_child + 1, self_child + 1, other, other]
            )
            for start in range(0, len(a), _FRONTIER_PAIRS):
                chunk = slice(start, start + _FRONTIER_PAIRS)
                frontiers.append((a[chunk], b[chunk]))
