"""Health views, the reports built on them, and ledger audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from runledger.operators import audits, health, reconcile, reports, staged, timelines
from runledger.plans import views
from runledger.schemas import ATTEMPT_KEY, INVOCATION_KEY, RECORD_TABLES, TASK_KEY
from runledger.session import new_scratch_path
from runledger.sources.snapshot import Snapshot
from runledger.sources.tables import Namespace, parquet_table_ref


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registry row joined to its invocation facts, if any."""
    tables = Snapshot(spark, data_dir)
    return health.run_health(tables["capture_registry"], tables["invocations"])


def complete_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attempts whose registry, invocation and node rows reconcile."""
    attempts = reconcile.find_complete_attempts(*Snapshot(spark, data_dir).records())
    return attempts.select(*INVOCATION_KEY, "total_nodes")


def node_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node facts of complete attempts."""
    return health.node_health(*Snapshot(spark, data_dir).records())


def timeline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the last year's valid job and build task slices. Job slices have a null task run ID."""
    tables = Snapshot(spark, data_dir)
    filter_args = tables["monitored_jobs"], tables.settings
    job_slices = timelines.get_job_slices(tables["job_timeline"], *filter_args)
    slices = timelines.get_task_slices(
        tables["task_timeline"], *filter_args
    ).unionByName(
        job_slices.withColumnRenamed("run_id", "job_run_id"), allowMissingColumns=True
    )
    period_columns = ["period_start_time", "period_end_time"]
    return slices.select(*TASK_KEY, *period_columns, "result_state", "termination_code")


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last year's job timeline slices into one row per run."""
    tables = Snapshot(spark, data_dir)
    jobs = tables["monitored_jobs"]
    return timelines.job_run_health(tables["job_timeline"], jobs, tables.settings)


def task_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last year's task timeline slices into one row per build task run."""
    tables = Snapshot(spark, data_dir)
    jobs = tables["monitored_jobs"]
    return timelines.task_run_health(tables["task_timeline"], jobs, tables.settings)


def job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join job runs to their build tasks and captured evidence."""
    queries = job_run_health, task_run_health, run_health
    return health.job_health(*(query(spark, data_dir) for query in queries))


def publish_health_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views to scratch space without and then with timelines, and count their rows."""
    tables = Snapshot(spark, data_dir)
    missing_snapshot = Snapshot(spark, new_scratch_path(spark, "no-timelines"))
    table_refs = [parquet_table_ref(spark, tables.path(name)) for name in RECORD_TABLES]
    summaries = []
    for timelines_readable, snapshot in ((False, missing_snapshot), (True, tables)):
        namespace = Namespace(spark, new_scratch_path(spark, "views"))
        source = views.Timelines(snapshot, tables.settings)
        for name, warning in views.publish_health_views(
            namespace, table_refs, source
        ).items():
            view = (
                spark.range(0) if warning else spark.table(f"{namespace.name}.{name}")
            )
            summaries.append(
                view.agg(
                    lit(timelines_readable).alias("timelines_readable"),
                    lit(name).alias("view_name"),
                    lit(warning is None).alias("published"),
                    when(lit(warning is None), count("*")).alias("row_count"),
                    lit(warning).cast("string").alias("warning_code"),
                )
            )
    return reduce(DataFrame.union, summaries)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently captured attempts."""
    return reports.get_recent_runs(run_health(spark, data_dir))


def latest_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest invocation for each job."""
    return reports.latest_invocations(run_health(spark, data_dir))


def recent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent job health rows by end time."""
    return reports.get_recent_jobs(job_health(spark, data_dir))


def captures_needing_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attempts whose capture or cleanup is not finished."""
    return reports.captures_needing_action(run_health(spark, data_dir))


def problem_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes of complete attempts that have a failure or warning status."""
    return reports.problem_nodes(node_health(spark, data_dir))


def attempt_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve operator-supplied run and task IDs to attempt keys."""
    tables = Snapshot(spark, data_dir)
    return reports.look_up_attempts(tables["review_keys"], tables["capture_registry"])


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labelled attempts, such as before and after a change, at run level."""
    tables = Snapshot(spark, data_dir)
    registry, invocations, _ = _load_reviewed_records(tables)
    return reports.compare_runs(
        tables["review_keys"], health.run_health(registry, invocations)
    )


def compare_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labelled attempts at node level."""
    tables = Snapshot(spark, data_dir)
    nodes = health.node_health(*_load_reviewed_records(tables))
    return reports.compare_nodes(tables["review_keys"], nodes)


def status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by capture status, cleanup status and error code."""
    return reports.status_histogram(Snapshot(spark, data_dir)["capture_registry"])


def unresolved_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows with a pending retry or cleanup."""
    return reports.count_unresolved(Snapshot(spark, data_dir)["capture_registry"])


def evidence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many finished runs have complete evidence, by job and month."""
    return reports.compute_evidence_coverage(job_health(spark, data_dir))


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that failed or exceeded their job's duration warning threshold."""
    jobs = Snapshot(spark, data_dir)["monitored_jobs"]
    return timelines.find_run_alerts(job_run_health(spark, data_dir), jobs)


def idempotency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that repeated sweeps did not duplicate any attempt's rows."""
    return audits.idempotency_audit(*Snapshot(spark, data_dir).records())


def exactly_once_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each attempt, including recorded evidence gaps, has exactly one registry row."""
    return audits.exactly_once_audit(Snapshot(spark, data_dir)["capture_registry"])


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate attempt keys in the registry or staging, which block the affected jobs."""
    tables = Snapshot(spark, data_dir)
    staged_attempts = staged.staged_attempts(tables["staged_files"], tables.settings)
    return audits.find_duplicate_attempts(tables["capture_registry"], staged_attempts)


def evidence_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each archived attempt's expected paths and compare them with the registry."""
    tables = Snapshot(spark, data_dir)
    return audits.derive_evidence_paths(tables["capture_registry"], tables.settings)


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stored archives that are modified, misplaced or orphaned."""
    tables = Snapshot(spark, data_dir)
    registry = tables["capture_registry"]
    return audits.verify_archive_integrity(
        tables["evidence_archives"], registry, tables.settings
    )


def deployment_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the acceptance checks to every successful one-time run."""
    tables = Snapshot(spark, data_dir)
    runs = tables["job_runs"]
    jobs = tables["monitored_jobs"]
    return audits.verify_deployments(runs, jobs, *tables.records())


def _load_reviewed_records(tables: Snapshot) -> list[DataFrame]:
    """Filter the record tables to reviewed attempts so only those are reconciled and joined."""
    review_keys = tables["review_keys"].select(*ATTEMPT_KEY).distinct()
    return [
        table.join(review_keys, ATTEMPT_KEY, "left_semi") for table in tables.records()
    ]
