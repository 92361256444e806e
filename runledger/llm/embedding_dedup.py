"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008).

Each vector's signature is its nearest pivots in order of distance, and the vector is added to the
posting lists of the first few. Two vectors in a list are a candidate pair if their signatures share
enough pivots, and are linked if their exact cosine similarity meets the threshold. Each pair is
assigned to only one list, so links are counted locally and never shuffled. Long lists are split
into tiles. The pivots and the number of lists per vector are fitted on a sample; see ``pivots``.

By the triangle inequality, all vectors within half the threshold angle of a pivot are linked to
each other. A large group of near-duplicates forms such a core, whose pairs are counted without
being enumerated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    nvl2,
    size,
    struct,
    when,
)

from runledger.llm.batches import Batches, rebatch_by_group
from runledger.llm.components import UnionFind, connected_components
from runledger.llm.frames import bounded_sample
from runledger.llm.grid import as_lists
from runledger.llm.pivots import (
    NO_CORE,
    MINI_BATCH_ROWS,
    Pivots,
    SearchParams,
    fit_pivots,
)
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

COSINE_THRESHOLD = 0.93
_POSTING_LIST_KEY = ["label", "size", "pivot"]
_TILE_KEY = [*_POSTING_LIST_KEY, "low_block", "high_block"]


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for the pivot-permutation index.

    The pivot count is ``pivots_per_root`` times the square root of the row count, capped at
    ``max_pivots``; pivots are drawn from a sample of twice that size. A vector's signature is its
    ``described_by`` nearest pivots, and it is added to the posting lists of the ``posted_to``
    nearest. Candidate pairs share at least ``min_shared`` pivots. ``described_by`` and ``posted_to``
    are increased until the sample reaches the target ``recall`` for pairs exactly at the threshold.
    A task holds two blocks of a list at once, each of about ``block_rows`` rows. A core has at
    least ``min_core`` distinct vectors.
    """

    pivots_per_root: float = 4.0
    max_pivots: int = 16_384
    described_by: int = 16
    posted_to: int = 8
    min_shared: int = 4
    block_rows: int = 2048
    min_core: int = 64
    recall: float = 0.95


# A single posting list misses no links, but the cost is quadratic in the rows per label.
EXACT_INDEX = IndexConfig(max_pivots=1)


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Link same-label rows (``vec_id``, ``embedding``, ``label``) with high cosine similarity.

    Returns one row per id: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and
    ``kept``. Every link meets the threshold, but some may be missed; use ``measure_recall`` to
    estimate how many, or ``EXACT_INDEX`` to miss none. Identical vectors are indexed once but still
    count as separate links.

    Vectors of different lengths are never linked. Neither are rows with a null label, or with a
    vector that is null, empty, all zeros or contains a null or non-finite value. Rows are
    deduplicated by id, keeping the smallest. Rows with a null id collapse into one unlinked row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    deduped_df = materialize(_deduplicate_by_id(embeddings), "embeddings")
    distinct_df = deduped_df.dropna().groupBy("label", "vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "vectors")

    pivots, index = _fit_index(distinct_df, threshold, index)
    signatures_df = _with_core_stats(
        _assign_pivots(distinct_df, pivots, threshold, index), index.min_core
    )
    tiles_df = _assign_tiles(signatures_df, index).repartition(*_TILE_KEY)
    tiles_df = tiles_df.sortWithinPartitions(*_TILE_KEY, "block", "node")
    link_tiles = partial(_link_tiles, threshold=threshold, index=index)
    tile_links_df = tiles_df.mapInArrow(link_tiles, "node long, root long, links long")
    core_links_df = signatures_df.filter("core >= 0").selectExpr(
        "node", "core_root", "core_copies - copies"
    )
    links_df = materialize(tile_links_df.union(core_links_df), "links")

    roots_df = connected_components(links_df.filter("root < node").drop("links"))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = distinct_df.join(degrees_df, "node", "left").join(
        roots_df, "node", "left"
    )
    linked_df = linked_df.filter("copies > 1 OR links > 0")
    component_id = coalesce("root", "node", "vec_id")
    return deduped_df.join(linked_df, ["label", "vector"], "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    result_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    query_modulus: int = 50,
    block_rows: int = 10_000,
) -> float:
    """Return the fraction of true links that ``find_near_duplicates`` found, or 1 if none exist.

    Rows whose id is divisible by ``query_modulus`` are used as queries. They are compared with all
    rows by brute force, in one pass per block of ``block_rows`` queries.
    """
    vectors_df = materialize(_deduplicate_by_id(embeddings).dropna(), "vectors")
    is_query = col("vec_id") % query_modulus == 0
    true_links = 0
    for block in batched(vectors_df.filter(is_query).toLocalIterator(), block_rows):
        queries = pa.RecordBatch.from_pylist([row.asDict() for row in block])
        counts_df = vectors_df.mapInArrow(
            partial(_count_links, queries, threshold), "links long"
        )
        true_links += counts_df.agg(F.sum("links")).first()[0]
    found_links = result_df.filter(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its ``label`` and ``vector``.

    The vector is null unless it is finite and non-zero and the id is not null.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite & exists("embedding", lambda value: value != 0) & isnotnull("vec_id")
    )
    row = struct("label", when(is_valid, col("embedding")).alias("vector"))
    by_id = embeddings.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _to_unit_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """L2-normalise vectors in double precision, then zero-pad or truncate them to one width."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(sizes.max(initial=1), width or 0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _fit_index(
    distinct_df: DataFrame, threshold: float, index: IndexConfig
) -> tuple[Pivots, IndexConfig]:
    num_pivots = min(
        math.ceil(index.pivots_per_root * math.sqrt(distinct_df.count())),
        index.max_pivots,
    )
    sample = (
        bounded_sample(distinct_df, 2 * num_pivots + 16, "node")
        .select("vector")
        .toArrow()
    )
    min_params = SearchParams(index.posted_to, index.described_by, index.min_shared)
    vectors = _to_unit_matrix(sample["vector"].combine_chunks()).astype(np.float32)
    pivots, fitted_params = fit_pivots(
        vectors, num_pivots, threshold, min_params, index.recall
    )
    return pivots, replace(index, **fitted_params._asdict())


def _assign_pivots(
    distinct_df: DataFrame, pivots: Pivots, threshold: float, index: IndexConfig
) -> DataFrame:
    """Add the nearest ``pivots``, and the closest as ``core`` if within half the threshold angle."""
    pivots_broadcast = distinct_df.sparkSession.sparkContext.broadcast(pivots.vectors)

    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        local_pivots = Pivots(pivots_broadcast.value)
        unit_vectors = _to_unit_matrix(vectors, local_pivots.vectors.shape[1]).astype(
            np.float32
        )
        ranked_pivots = local_pivots.nearest(unit_vectors, index.described_by)
        cores = local_pivots.cores(unit_vectors, ranked_pivots[:, 0], threshold)
        return pa.StructArray.from_arrays(
            [as_lists(ranked_pivots), cores], ["pivots", "core"]
        )

    nearest = arrow_udf(nearest_pivots, "pivots array<int>, core int")("vector")
    signatures_df = distinct_df.withColumns(
        {"size": size("vector"), "nearest": nearest}
    )
    return materialize(
        signatures_df.select(*distinct_df.columns, "size", "nearest.*"), "permutations"
    )


def _with_core_stats(signatures_df: DataFrame, min_core: int) -> DataFrame:
    """Clear ``core`` for cores below ``min_core``; add the smallest id and row count of the rest."""
    core_key = ["label", "size", "core"]
    cores_df = signatures_df.filter("core >= 0").groupBy(core_key)
    cores_df = cores_df.agg(
        count("*").alias("members"),
        F.min("node").alias("core_root"),
        F.sum("copies").alias("core_copies"),
    )
    cores_df = materialize(
        cores_df.filter(col("members") >= min_core).drop("members"), "cores"
    )
    members_df = signatures_df.filter("core >= 0").join(cores_df, core_key, "left")
    members_df = members_df.withColumn("core", nvl2("core_root", "core", lit(NO_CORE)))
    return members_df.unionByName(
        signatures_df.filter("core < 0"), allowMissingColumns=True
    )


def _assign_tiles(signatures_df: DataFrame, index: IndexConfig) -> DataFrame:
    """Replicate each posting to every tile (pair of blocks) of its list that includes its block.

    Each core has dedicated blocks, which are paired only with blocks outside that core.
    """
    postings_df = signatures_df.withColumn(
        "pivot", explode(F.slice("pivots", 1, index.posted_to))
    )
    block_count = ceil(count("*") / index.block_rows).alias("own")
    list_window = Window.partitionBy(_POSTING_LIST_KEY)
    layout_df = postings_df.groupBy(*_POSTING_LIST_KEY, "core").agg(block_count)
    layout_df = layout_df.withColumns(
        {
            "blocks": F.sum("own").over(list_window),
            "stop": F.sum("own").over(list_window.orderBy("core")),
        }
    )
    layout_df = materialize(layout_df.filter("blocks > 1"), "long-lists")
    paired_blocks_expr = """if(core < 0, sequence(0, blocks - 1),
        transform(array_repeat(stop, int(blocks - own)), (next, step) -> (next + step) % blocks))"""
    blocked_df = postings_df.join(
        layout_df, [*_POSTING_LIST_KEY, "core"], "left"
    ).fillna(1, ["own", "blocks", "stop"])
    block_expr = "stop - 1 - pmod(xxhash64(node), own) AS block"
    blocked_df = blocked_df.selectExpr(
        "*", block_expr, f"explode({paired_blocks_expr}) AS other"
    )
    tile_exprs = (
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    return blocked_df.selectExpr(
        *_POSTING_LIST_KEY, *tile_exprs, "block", "node", "copies", "pivots", "vector"
    )


def _link_tiles(
    batches: Batches, threshold: float, index: IndexConfig
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEY):
        int_columns = batch.select(
            ["pivot", "block", "low_block", "high_block", "copies"]
        )
        pivot, block, low_block, high_block, copies = (
            column.to_numpy() for column in int_columns.columns
        )
        vectors = _to_unit_matrix(batch["vector"])
        pivots = batch["pivots"].flatten().to_numpy().reshape(len(batch), -1)
        union_find = UnionFind(batch["node"].to_numpy())
        link_counts = np.zeros(len(union_find.ids), np.int64)
        for start, stop in pairwise(bounds):
            tile = np.arange(start, stop)
            sides = (
                tile[block[tile] == low_block[start]],
                tile[block[tile] == high_block[start]],
            )
            for left, right in _candidate_pairs(pivots, *sides, pivot[start], index):
                is_similar = _cosines(vectors, left, right) >= threshold
                left, right = left[is_similar], right[is_similar]
                np.add.at(link_counts, union_find.ranks[left], copies[right])
                np.add.at(link_counts, union_find.ranks[right], copies[left])
                union_find.link(left, right)
        result = pa.record_batch(
            {"node": union_find.ids, "root": union_find.roots(), "links": link_counts}
        )
        yield result.filter(link_counts > 0)


def _candidate_pairs(
    pivots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    tile_pivot: int,
    index: IndexConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's row pairs that share enough pivots and no posting list of a lower pivot id."""
    if not len(left) or not len(right) or left[0] == right[-1]:
        return
    # Index the right side as pivot-by-row indicator matrices; the last row covers all other pivots.
    right_pivots, inverse = np.unique(pivots[right], return_inverse=True)
    in_signature, in_posting_list = np.zeros(
        (2, len(right_pivots) + 1, len(right)), np.uint8
    )
    in_signature[inverse, np.arange(len(right))[:, None]] = 1
    in_posting_list[inverse[:, : index.posted_to], np.arange(len(right))[:, None]] = 1
    in_posting_list[np.searchsorted(right_pivots, tile_pivot) :] = 0
    for start in range(0, len(left), MINI_BATCH_ROWS):
        left_chunk = left[start : start + MINI_BATCH_ROWS]
        pivot_indices = np.searchsorted(right_pivots, pivots[left_chunk])
        pivot_indices[
            right_pivots.take(pivot_indices, mode="clip") != pivots[left_chunk]
        ] = len(right_pivots)
        shared_counts = in_signature[pivot_indices].sum(axis=1, dtype=np.uint8)
        has_min_shared = shared_counts >= min(index.min_shared, pivot_indices.shape[1])
        in_earlier_list = in_posting_list[pivot_indices[:, : index.posted_to]].any(
            axis=1
        )
        rows, columns = np.nonzero(
            has_min_shared & ~in_earlier_list & (left_chunk[:, None] < right)
        )
        if len(rows):
            yield left_chunk[rows], right[columns]


def _cosines(vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    unique_left, left_inverse = np.unique(left, return_inverse=True)
    unique_right, right_inverse = np.unique(right, return_inverse=True)
    return (vectors[unique_left] @ vectors[unique_right].T)[left_inverse, right_inverse]


def _count_links(
    queries: pa.RecordBatch, threshold: float, batches: Batches
) -> Batches:
    def get_match_keys(records: pa.RecordBatch) -> list[np.ndarray]:
        columns = (
            records["vec_id"],
            records["label"],
            pc.list_value_length(records["vector"]),
        )
        return [column.to_numpy(zero_copy_only=False) for column in columns]

    query_vectors = _to_unit_matrix(queries["vector"])
    for batch in batches:
        for start in range(0, len(batch), MINI_BATCH_ROWS):
            chunk = batch[start : start + MINI_BATCH_ROWS]
            same_id, same_label, same_size = map(
                np.equal.outer, get_match_keys(chunk), get_match_keys(queries)
            )
            is_similar = (
                _to_unit_matrix(chunk["vector"], query_vectors.shape[1])
                @ query_vectors.T
                >= threshold
            )
            is_linked = is_similar & same_label & same_size & ~same_id
            yield pa.record_batch({"links": [int(is_linked.sum())]})
