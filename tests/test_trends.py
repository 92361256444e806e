"""Tests for skewed groups, sketch-based approximate aggregates and ML models."""

import math
from collections import defaultdict
from datetime import UTC, datetime
from statistics import mean, median

from pyspark.sql import Window
from pyspark.sql.functions import count, row_number

from runledger.operators import forecasts, reconcile, trends
from runledger.operators.ranking import with_position
from runledger.queries import trends as queries
from runledger.sources.snapshot import Snapshot
from tests.builders import make_df, run
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    query_relation,
    collect_tuples,
)


def test_positions_match_row_number_for_skewed_group_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS team",
        "nullif(hash(id) % 50, 7) AS score",
        "id",
    )
    team_window = Window.partitionBy("team")
    expected_df = df.withColumns(
        {
            "position": row_number().over(team_window.orderBy("score", "id")),
            "group_size": count("*").over(team_window),
        }
    )
    ranked_df = with_position(df, ["team"], ["score", "id"])
    assert_same_rows(ranked_df, expected_df)
    hot_key_df = session.read.parquet(*ranked_df.inputFiles()).filter("team = -1")
    assert hot_key_df.select("slice").distinct().count() > 1


def test_sliding_median_is_exact_across_blocks(spark, data_dir):
    tables = Snapshot(spark, data_dir)
    complete_attempts_df = reconcile.find_complete_attempts(*tables.records())
    expected = query_relation(data_dir, "slow_node_runs")
    assert expected
    for block_rows in (4, 13):
        actual_df = trends.slow_node_runs(
            complete_attempts_df, tables["node_results"], block_rows=block_rows
        )
        assert_same_rows(actual_df, expected)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations_by_group = defaultdict(list)
    for node in query_relation(data_dir, "node_health"):
        if node["status"] != "skipped":
            group_key = node["workspace_id"], node["job_id"], node["resource_type"]
            durations_by_group[group_key].append(node["execution_seconds"])
    estimates = collect_tuples(queries.node_duration_percentiles(spark, data_dir))
    assert [row[:4] for row in estimates] == sorted(
        (*k, len(v)) for k, v in durations_by_group.items()
    )
    for row in estimates:
        sorted_durations = sorted(durations_by_group[row[:3]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_durations)), 1)
            assert (
                estimate
                in sorted_durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_durations))
                ]
            )


def test_distinct_estimates_match_exact_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT workspace_id, period, count(*) AS node_rows,
               count(DISTINCT (job_id, unique_id)) AS distinct_nodes,
               count(DISTINCT (job_id, job_run_id)) AS distinct_runs
        FROM (SELECT *, unnest([strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m'), 'all']) AS period
              FROM node_results)
        GROUP BY ALL"""
    assert_same_rows(
        queries.active_node_estimates(spark, data_dir),
        run_sql(data_dir, exact_counts_sql),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    nodes_df = spark.range(400_000).selectExpr(
        "1L AS workspace_id",
        "id % 7 AS job_id",
        "id AS job_run_id",
        "string(id) AS unique_id",
        "timestamp_seconds(id * 20) AS ingested_at",
    )
    columns = "period", "distinct_nodes", "distinct_runs"
    baseline = collect_tuples(trends.estimate_active_nodes(nodes_df), *columns)
    assert all(abs(estimate / 400_000 - 1) < 0.05 for estimate in baseline[-1][1:])
    duplicated_df = nodes_df.union(nodes_df.filter("job_id < 3")).repartition(5)
    assert (
        collect_tuples(trends.estimate_active_nodes(duplicated_df), *columns)
        == baseline
    )


def test_duration_model_beats_median_baseline_on_held_out_builds(spark, large_dir):
    scored_rows = collect_dicts(queries.build_duration_model(spark, large_dir))
    training_durations = [
        row["elapsed_seconds"]
        for row in query_relation(large_dir, "invocations")
        if row["generated_at"] < queries.TRAINING_CUTOFF
    ]

    def mean_absolute_log_error(predictions):
        pairs = zip(scored_rows, predictions)
        return mean(
            abs(math.log1p(row["elapsed_seconds"]) - math.log1p(pred))
            for row, pred in pairs
        )

    assert mean_absolute_log_error(
        row["predicted_seconds"] for row in scored_rows
    ) < 0.7 * mean_absolute_log_error([median(training_durations)] * len(scored_rows))
    assert_same_rows(queries.build_duration_model(spark, large_dir), scored_rows)


def test_failure_model_meets_auc_and_calibration_thresholds_on_held_out_runs(
    spark, large_dir
):
    scored_rows = collect_dicts(queries.run_failure_model(spark, large_dir))
    positive_scores, negative_scores = (
        [row["failure_probability"] for row in scored_rows if row["failed"] == label]
        for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.58
    )
    assert (
        abs(
            mean(positive_scores + negative_scores)
            - len(positive_scores) / len(scored_rows)
        )
        <= 0.03
    )
    assert_same_rows(queries.run_failure_model(spark, large_dir), scored_rows)


def test_failure_features_do_not_leak_current_or_future_outcomes(spark):
    def compute_features(later_state):
        records = [
            run(run_id=1, days_ago=3, state={"result_state": "FAILED"}),
            run(run_id=2, days_ago=2, state={"result_state": later_state}),
            run(run_id=3, days_ago=1, state={"result_state": later_state}),
        ]
        examples_df = forecasts.prepare_run_examples(
            make_df(spark, "job_runs", records)
        )
        return collect_tuples(
            examples_df.filter("run_id < 3"), "run_id", *forecasts.FAILURE_FEATURES
        )

    assert compute_features("SUCCESS") == compute_features("FAILED")


def test_models_return_default_predictions_without_training_data(spark, small_dir):
    early_cutoff = datetime(2000, 1, 1, tzinfo=UTC)
    durations_df = queries.build_duration_model(spark, small_dir, early_cutoff)
    assert set(collect_tuples(durations_df, "predicted_seconds")) == {(0.0,)}
    probabilities_df = queries.run_failure_model(spark, small_dir, early_cutoff)
    assert set(collect_tuples(probabilities_df, "failure_probability")) == {(0.5,)}
