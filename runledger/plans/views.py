"""Publish the health views to the catalog, where any session can query them by name."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from runledger.operators import health, timelines
from runledger.session import run_concurrently
from runledger.settings import Settings
from runledger.sources.snapshot import Snapshot
from runledger.sources.tables import Namespace, parquet_table_ref

TIMELINE_VIEWS = ["job_run_health", "task_run_health", "job_health"]
TIMELINES_UNAVAILABLE = "SYSTEM_LAKEFLOW_VIEW_UNAVAILABLE"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Timelines:
    """The scheduler's timeline tables, which the collector may not have permission to read.

    ``tables`` loads ``monitored_jobs``, ``job_timeline`` and ``task_timeline`` lazily.
    """

    tables: Snapshot
    settings: Settings

    def runs_sql(self, spec: timelines.TimelineSpec) -> str:
        """Return SQL that aggregates a timeline into one row per run."""
        table_names = spec.table, "monitored_jobs"
        timeline, jobs = (
            parquet_table_ref(self.tables.spark, self.tables.path(n))
            for n in table_names
        )
        recent = spec.recent_sql(timeline, self.settings.timeline_start)
        monitored = spec.monitored_sql(f"({recent})", jobs)
        return spec.folded_sql(f"({monitored})")


def publish_health_views(
    namespace: Namespace, record_tables: Sequence[str], source: Timelines | None = None
) -> dict[str, str | None]:
    """Create or replace the views; return each one's warning code, or None if it was published.

    ``record_tables`` holds the SQL names of the registry, invocation and node tables. The views
    reference them by name, so they reflect later writes. Only the timeline start is fixed at
    publish time.

    Run and node health are always published. The three timeline views are attempted if ``source``
    is given. If it cannot be read, they are dropped with a warning and the job continues.
    """
    spark = namespace.spark

    def create_view(name: str, query: str) -> str:
        spark.sql(f"CREATE OR REPLACE VIEW {namespace.name}.{name} AS {query}")
        return f"{namespace.name}.{name}"

    def create_run_views() -> str | None:
        run_view = create_view("run_health", health.run_health_sql(*record_tables[:2]))
        try:
            if source:
                job_run_view = create_view(
                    "job_run_health", source.runs_sql(timelines.JOB_TIMELINE)
                )
                task_run_view = create_view(
                    "task_run_health", source.runs_sql(timelines.TASK_TIMELINE)
                )
                create_view(
                    "job_health",
                    health.job_health_sql(job_run_view, task_run_view, run_view),
                )
        except (PySparkException, Py4JJavaError):
            log.warning("timeline views were not published: %s", TIMELINES_UNAVAILABLE)
            for name in reversed(TIMELINE_VIEWS):
                spark.sql(f"DROP VIEW IF EXISTS {namespace.name}.{name}")
            return TIMELINES_UNAVAILABLE
        return None

    warning, _ = run_concurrently(
        spark,
        create_run_views,
        lambda: create_view("node_health", health.node_health_sql(*record_tables)),
    )
    timeline_warnings = dict.fromkeys(TIMELINE_VIEWS if source else (), warning)
    return dict.fromkeys(["run_health", "node_health"]) | timeline_warnings
