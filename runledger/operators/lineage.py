"""Lineage analysis of the dependency graphs in build manifests.

There are many graphs, but edges never cross manifests and the file size limit bounds each graph.
Each one is therefore kept in a single row and traversed locally, which avoids shuffling every edge
once per level of depth. The traversals of a large graph are split across several tasks.

All functions take the output of ``parse_pairs(..., parents=True)``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    isnull,
    row_number,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.functions import graphs
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, STATUS_CLASSES
from runledger.session import register_pickle_by_value

ORIGINS_PER_ROW = 500
ROWS_PER_BATCH = 50_000

register_pickle_by_value(graphs.__name__)


def get_latest_graphs(parsed_df: DataFrame) -> DataFrame:
    """Return the most recently generated valid artifact pair for each job."""
    newest_first = map(desc, ["generated_at", *ATTEMPT_KEY[2:]])
    rank = row_number().over(Window.partitionBy(*JOB_KEY).orderBy(*newest_first))
    return (
        parsed_df.where("validation_error IS NULL")
        .withColumn("rank", rank)
        .where("rank = 1")
    )


def find_node_ancestors(parsed_df: DataFrame) -> DataFrame:
    """Return all ancestors of each node in a job's latest graph, with their shortest distances."""

    def iter_ancestors(graph: list[dict], origins: list[str]) -> Iterator[tuple]:
        parents = {node["unique_id"]: node["parents"] for node in graph}
        for origin in origins:
            distances = graphs.shortest_distances(parents, [origin])
            yield from (
                (origin, node, distance)
                for node, distance in distances.items()
                if distance
            )

    latest_df = get_latest_graphs(
        parsed_df.withColumn("graph", _graph_column("parents"))
    )
    job_graphs_df = latest_df.select(
        *JOB_KEY, "graph", col("graph.unique_id").alias("origins")
    )
    return _walk(
        job_graphs_df,
        iter_ancestors,
        "unique_id string, ancestor_id string, distance int",
    )


def compute_failure_impact(parsed_df: DataFrame) -> DataFrame:
    """Compute each failed node's downstream impact. For a test, start from the nodes it tests."""

    def iter_impacts(graph: list[dict], origins: list[str]) -> Iterator[tuple]:
        nodes = {node["unique_id"]: node for node in graph}
        children = defaultdict(list)
        for node_id, node in nodes.items():
            for parent in node["parents"]:
                children[parent].append(node_id)
        for origin in origins:
            is_test = nodes[origin]["resource_type"] == "test"
            distances = graphs.shortest_distances(
                children, nodes[origin]["parents"] if is_test else [origin]
            )
            downstream = {
                node_id: distance
                for node_id, distance in distances.items()
                if distance and node_id != origin
            }
            skipped_count = sum(
                nodes[node_id]["status"] == "skipped" for node_id in downstream
            )
            yield origin, len(downstream), skipped_count, max(
                downstream.values(), default=0
            )

    failed_nodes = F.filter(
        "nodes", lambda node: node["status"].isin(STATUS_CLASSES["failed"])
    )
    attempts_df = parsed_df.where(
        "validation_error IS NULL AND failed_nodes > 0"
    ).select(
        *ATTEMPT_KEY,
        _graph_column("parents", "resource_type", "status"),
        failed_nodes["unique_id"].alias("origins"),
    )
    result_ddl = "unique_id string, downstream_nodes long, skipped_downstream long, max_distance int"
    return _walk(attempts_df, iter_impacts, result_ddl)


def find_critical_path(parsed_df: DataFrame) -> DataFrame:
    """Compute each build's critical path length, which is its duration with unlimited threads."""

    def critical_path_seconds(graph: list[dict]) -> float | None:
        parents = {node["unique_id"]: node["parents"] for node in graph}
        weights = {node["unique_id"]: node["execution_seconds"] for node in graph}
        return graphs.critical_path_weight(parents, weights)

    @arrow_udf("double")
    def critical_path_udf(builds: pa.Array) -> pa.Array:
        return pa.array(
            (critical_path_seconds(build.as_py()) for build in builds), pa.float64()
        )

    durations_df = parsed_df.where("validation_error IS NULL").select(
        *ATTEMPT_KEY,
        expr(
            "aggregate(nodes.execution_seconds, 0D, (sum, next) -> sum + next) AS total_seconds"
        ),
        critical_path_udf(_graph_column("parents", "execution_seconds")).alias(
            "critical_seconds"
        ),
    )
    return durations_df.withColumn("has_cycle", isnull("critical_seconds"))


def _graph_column(*fields: str) -> Column:
    def select_fields(node: Column) -> Column:
        return struct(*(node[name].alias(name) for name in ("unique_id", *fields)))

    return transform("nodes", select_fields).alias("graph")


def _walk(
    df: DataFrame, traverse: Callable[..., Iterator[tuple]], result_ddl: str
) -> DataFrame:
    """Stream the results of ``traverse(graph, origins)`` per row, prefixed with its other columns."""
    keys_df = df.drop("graph", "origins")
    key_cols = keys_df.columns
    schema = StructType([*keys_df.schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)
    chunked_df = (
        df.withColumn(
            "first",
            expr(
                f"explode(sequence(1, greatest(size(origins), 1), {ORIGINS_PER_ROW}))"
            ),
        )
        .withColumn("origins", F.slice("origins", col("first"), ORIGINS_PER_ROW))
        .repartition(*key_cols, "first")
    )

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        output_rows = (
            (*(row[name] for name in key_cols), *result)
            for row in input_rows
            for result in traverse(row["graph"], row["origins"])
        )
        for chunk in batched(output_rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return chunked_df.mapInArrow(traverse_partition, schema)
