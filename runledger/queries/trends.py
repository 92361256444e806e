"""Trend analysis and forecasting queries over build history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from runledger.operators import forecasts, health, reconcile, trends
from runledger.schemas import INVOCATION_KEY
from runledger.session import materialize, new_scratch_path
from runledger.sources.snapshot import Snapshot

TRAINING_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


def graph_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the seeds, models and tests of each complete attempt."""
    return trends.summarize_graphs(*Snapshot(spark, data_dir).records())


def graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each job's project graph between consecutive builds."""
    tables = Snapshot(spark, data_dir)
    complete_attempts = reconcile.find_complete_attempts(*tables.records())
    return trends.detect_graph_changes(complete_attempts, tables["node_results"])


def flaky_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes that fail and then succeed on a retry or repair of the same run."""
    return trends.find_flaky_nodes(
        health.node_health(*Snapshot(spark, data_dir).records())
    )


def node_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which a node kept failing across builds, and its duration."""
    tables = Snapshot(spark, data_dir)
    complete_attempts = reconcile.find_complete_attempts(*tables.records())
    return trends.find_node_outages(complete_attempts, tables["node_results"])


def slow_node_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag executions that took more than three times the node's rolling median duration."""
    tables = Snapshot(spark, data_dir)
    complete_attempts = reconcile.find_complete_attempts(*tables.records())
    return trends.slow_node_runs(complete_attempts, tables["node_results"])


def node_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate node duration percentiles by job and resource type."""
    nodes = health.node_health(*Snapshot(spark, data_dir).records())
    return trends.compute_duration_percentiles(nodes)


def active_node_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each workspace's distinct node and run counts, per month and overall."""
    return trends.estimate_active_nodes(Snapshot(spark, data_dir)["node_results"])


def build_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a duration model on builds before the cutoff and score the remaining builds."""
    examples = forecasts.prepare_build_examples(
        Snapshot(spark, data_dir)["invocations"]
    )
    is_training = col("generated_at") < lit(cutoff)
    model_path = new_scratch_path(spark, "duration-model")
    forecasts.fit_build_duration(examples.filter(is_training), model_path)
    predictions = forecasts.predict_build_duration(
        examples.filter(~is_training), model_path
    )
    return predictions.select(*INVOCATION_KEY, "elapsed_seconds", "predicted_seconds")


def run_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a failure classifier on runs started before the cutoff and score the remaining runs."""
    examples = materialize(
        forecasts.prepare_run_examples(Snapshot(spark, data_dir)["job_runs"]), "runs"
    )
    is_training = col("start_time") < unix_millis(lit(cutoff))
    model_path = new_scratch_path(spark, "failure-model")
    forecasts.fit_run_failure(examples.filter(is_training), model_path)
    predictions = forecasts.predict_run_failure(
        examples.filter(~is_training), model_path
    )
    return predictions.select("run_id", "job_id", "failed", "failure_probability")
