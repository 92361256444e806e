"""Smoke test a new deployment by capturing one build into an empty ledger."""

from dataclasses import replace

from pyspark.sql import DataFrame

from runledger.plans.build import BuildResult
from runledger.plans.sweep import Collector
from runledger.schemas import INVOCATION_KEY
from runledger.settings import Settings
from runledger.sources.ledger import Ledger
from runledger.sources.staging import ScratchStagingArea


def capture_build(
    result: BuildResult,
    attempt_key: tuple[int, ...],
    staging: ScratchStagingArea,
    ledger: Ledger,
    jobs: DataFrame,
    runs: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Stage a build's files under ``attempt_key``, sweep, and read its nodes from the health views.

    ``jobs`` and ``runs`` hold the scheduler metadata for that attempt. The sweep runs twice, as an
    operator would run it, to demonstrate that it is idempotent.
    """
    settings = replace(settings, staging_root=staging.root)
    staging.stage(attempt_key, result.files(settings))
    collector = Collector(ledger, staging, settings)
    for _ in range(2):
        collector.sweep(jobs, runs)
    view_names = (
        f"{ledger.namespace.name}.{name}" for name in ("node_health", "run_health")
    )
    node_health, run_health = map(ledger.spark.table, view_names)
    return node_health.join(run_health, INVOCATION_KEY).select(
        "node_name",
        "resource_type",
        "status",
        "failures",
        "rows_affected",
        "execution_seconds",
        "capture_status",
        "staging_cleanup_status",
        "invocation_status",
        "total_nodes",
    )
