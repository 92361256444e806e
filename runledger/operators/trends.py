"""How projects and their nodes behave from build to build, from complete attempts only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    percentile_approx,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from runledger.functions.rules import first_match
from runledger.functions.times import utc_month_start
from runledger.operators.merge import build_key_bloom_filter
from runledger.operators.ranking import with_position
from runledger.operators.reconcile import find_complete_attempts
from runledger.schemas import (
    INVOCATION_KEY,
    JOB_KEY,
    NODE_KEY_COLUMNS,
    RUN_KEY,
    STATUS_CLASSES,
)
from runledger.session import materialize

JOB_NODE_KEY = [*JOB_KEY, "unique_id"]
BUILD_ORDER = ["generated_at", *INVOCATION_KEY[2:]]
SEED_ROWS_EXPR = "if(resource_type = 'seed', rows_affected, NULL)"


def summarize_graphs(
    registry: DataFrame, invocations: DataFrame, nodes: DataFrame
) -> DataFrame:
    """What each complete attempt built: its nodes by type and the rows that its seeds loaded."""
    kinds = "seed", "model", "test"
    counts = {f"{kind}_nodes": f"count_if(resource_type = '{kind}')" for kind in kinds}
    measures = counts | {"seed_rows": f"try_sum({SEED_ROWS_EXPR})"}
    shapes = find_complete_attempts(registry, invocations, nodes, **measures).fillna(
        0, list(counts)
    )
    return shapes.selectExpr(
        *INVOCATION_KEY,
        "generated_at",
        "elapsed_seconds",
        *counts,
        "total_nodes - seed_nodes - model_nodes - test_nodes AS other_nodes",
        "seed_rows",
    )


def detect_graph_changes(complete: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that each build ADDED or REMOVED, and the seeds whose row count moved.

    Each node row counts as the "after" of its own build and the "before" of the job's next one.
    One aggregation then compares all neighbouring builds, without joining nodes to nodes.
    """
    step = [*JOB_KEY, "position"]
    builds = complete.filter("is_build").select(*INVOCATION_KEY, "generated_at")
    builds = with_position(builds, JOB_KEY, BUILD_ORDER).select(
        *INVOCATION_KEY, "position"
    )
    previous = builds.selectExpr(
        *JOB_KEY, "position + 1 AS position", "invocation_id AS previous_invocation_id"
    )
    sides = (
        nodes.join(builds, INVOCATION_KEY)
        .withColumn("is_before", expr("explode(array(false, true))"))
        .withColumn("position", expr("position + int(is_before)"))
    )
    compared = sides.groupBy(*step, "unique_id").agg(
        bool_or("is_before").alias("was_there"),
        bool_and("is_before").alias("is_gone"),
        expr(f"max(if(is_before, {SEED_ROWS_EXPR}, NULL)) AS rows_before"),
        expr(f"max(if(is_before, NULL, {SEED_ROWS_EXPR})) AS rows_after"),
    )
    change_kind = first_match(
        ("NOT was_there", "ADDED"),
        ("is_gone", "REMOVED"),
        ("rows_before <> rows_after", "SEED_ROWS"),
    )
    return (
        compared.withColumn("change_kind", change_kind)
        .filter("change_kind IS NOT NULL")
        .join(builds.join(previous, step), step)
        .select(
            *NODE_KEY_COLUMNS,
            "previous_invocation_id",
            "change_kind",
            "rows_before",
            "rows_after",
        )
    )


def find_flaky_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that failed and then succeeded in a later attempt of the same run."""
    status = col("status")
    attempt = expr(
        "shiftleft(bigint(repair_count), 32) + (execution_count + 2147483648)"
    )
    runs = nodes.groupBy(*RUN_KEY, "unique_id").agg(
        bool_or(status != "skipped").alias("executed"),
        F.min(when(status.isin(STATUS_CLASSES["failed"]), attempt)).alias(
            "first_failure"
        ),
        F.max(when(status.isin(STATUS_CLASSES["success"]), attempt)).alias(
            "last_success"
        ),
    )
    totals = runs.groupBy(*JOB_NODE_KEY).agg(
        count_if("executed").alias("executed_runs"),
        count("first_failure").alias("failed_runs"),
        expr("count_if(last_success > first_failure) AS recovered_runs"),
    )
    rate = expr("recovered_runs / executed_runs")
    return totals.filter("recovered_runs > 0").withColumn("flaky_rate", rate)


def find_node_outages(complete: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every unbroken series of a node's failed executions, and when the node next ran soundly.

    A build that skips or lacks the node neither extends nor ends a series. A failure's place among
    all executions less its place among the failures is constant along a series, so no task has to
    walk through a busy node's whole history.
    """
    is_failure = col("status").isin(STATUS_CLASSES["failed"])
    executions = (
        build_key_bloom_filter(nodes.filter(is_failure), JOB_NODE_KEY)(
            nodes.filter("status <> 'skipped'")
        )
        .join(complete.select(*INVOCATION_KEY, "generated_at"), INVOCATION_KEY)
        .groupBy(*NODE_KEY_COLUMNS, "generated_at")
        .agg(bool_or(is_failure).alias("failed"))
    )
    history = with_position(executions, JOB_NODE_KEY, BUILD_ORDER).selectExpr(
        *JOB_NODE_KEY, "position AS turn", "failed", "job_run_id", "generated_at"
    )
    failures = with_position(
        materialize(history.filter("failed"), "failures"), JOB_NODE_KEY, ["turn"]
    )
    series = failures.groupBy(*JOB_NODE_KEY, expr("turn - position AS series")).agg(
        F.min("generated_at").alias("started_at"),
        count("*").alias("failed_executions"),
        count_distinct("job_run_id").alias("failed_runs"),
        (F.max("turn") + 1).alias("turn"),
    )
    recoveries = history.selectExpr(
        *JOB_NODE_KEY, "turn", "generated_at AS recovered_at"
    )
    numbered = with_position(series, JOB_NODE_KEY, ["series"])
    return numbered.join(recoveries, [*JOB_NODE_KEY, "turn"], "left").selectExpr(
        *JOB_NODE_KEY,
        "int(position) AS outage_number",
        "started_at",
        "recovered_at",
        "failed_executions",
        "failed_runs",
        "(unix_micros(recovered_at) - unix_micros(started_at)) / 1e6 AS outage_seconds",
    )


def slow_node_runs(
    complete: DataFrame,
    nodes: DataFrame,
    factor: float = 3.0,
    history: int = 10,
    min_history: int = 5,
    block_rows: int = 100_000,
) -> DataFrame:
    """The executions that took over ``factor`` times the median of the node's previous ones.

    A node's executions are cut into blocks, each led by a copy of the previous block's tail. The
    sliding median is therefore exact, and no task sorts a busy node's whole history.
    """
    executions = (
        nodes.filter("status IN ('success', 'pass')")
        .join(complete.select(*INVOCATION_KEY, "generated_at"), INVOCATION_KEY)
        .groupBy(*NODE_KEY_COLUMNS, "generated_at")
        .agg(F.max("execution_seconds").alias("execution_seconds"))
    )
    own_block = f"position DIV {block_rows}"
    blocks = expr(
        f"explode(sequence({own_block}, (position + {history}) DIV {block_rows}))"
    )
    in_block = Window.partitionBy(*JOB_NODE_KEY, "block").orderBy("position")
    before = in_block.rowsBetween(-history, -1)
    median = expr(
        "(get(recent, (size(recent) - 1) >> 1) + get(recent, size(recent) >> 1)) / 2"
    )
    return (
        with_position(executions, JOB_NODE_KEY, BUILD_ORDER)
        .withColumn("block", blocks)
        .withColumn(
            "recent", sort_array(collect_list("execution_seconds").over(before))
        )
        .filter(f"block = {own_block} AND position > {min_history}")
        .select(*executions.columns, median.alias("baseline_seconds"))
        .filter(col("baseline_seconds") > 0)
        .filter(col("execution_seconds") > factor * col("baseline_seconds"))
    )


def compute_duration_percentiles(nodes: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Typical and tail durations per job and resource type, within 1 / ``accuracy`` in rank."""
    shares = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    quantiles = percentile_approx("execution_seconds", list(shares.values()), accuracy)
    return (
        nodes.filter("status <> 'skipped'")
        .groupBy(*JOB_KEY, "resource_type")
        .agg(
            count("*").alias("executions"),
            *(quantiles[index].alias(name) for index, name in enumerate(shares)),
        )
    )


def estimate_active_nodes(nodes: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct nodes and runs per workspace, for each month and for ``all`` time.

    The all-time figure is the union of the monthly theta sketches, so the facts are read once. A
    union depends only on the distinct values, and at 14 bits its standard error is 0.8 percent.
    """
    counted = {"distinct_nodes": "unique_id", "distinct_runs": "job_run_id"}
    monthly = nodes.groupBy(
        "workspace_id", utc_month_start(col("ingested_at")).alias("month")
    ).agg(
        count("*").alias("node_rows"),
        *(
            theta_sketch_agg(xxhash64("job_id", column), sketch_bits).alias(name)
            for name, column in counted.items()
        ),
    )
    periods = expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
    return (
        monthly.withColumn("period", periods)
        .groupBy("workspace_id", "period")
        .agg(
            F.sum("node_rows").alias("node_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
                for name in counted
            ),
        )
    )
