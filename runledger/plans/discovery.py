"""Discovery: reconcile run history, staging and the ledger to find pending work."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from runledger.operators import backlog, history, reconcile, staged
from runledger.operators.merge import build_key_bloom_filter
from runledger.schemas import JOB_KEY, RUN_KEY
from runledger.session import materialize, run_concurrently
from runledger.settings import Settings
from runledger.sources.staging import Survey


@dataclass(frozen=True)
class Discovery:
    """The three DataFrames that drive all downstream steps, along with their inputs.

    ``tasks`` holds the known task runs, ``folders`` the staged attempts with their verdicts, and
    ``records`` the registry state for attempts of the ``listed`` runs (possibly with a few extra
    attempts). ``faults`` lists jobs with corrupt registry rows or staging that cannot be listed.
    """

    jobs: DataFrame
    listed: DataFrame
    faults: DataFrame
    tasks: DataFrame
    folders: DataFrame
    records: DataFrame

    def materialized(self) -> "Discovery":
        """Return a copy with ``tasks``, ``folders`` and ``records`` materialized for reuse."""
        names = ["tasks", "folders", "records"]
        writes = (partial(materialize, getattr(self, name), name) for name in names)
        return replace(
            self, **dict(zip(names, run_concurrently(self.jobs.sparkSession, *writes)))
        )

    def findings(self) -> DataFrame:
        """Return the preflight errors that block a job."""
        return backlog.run_preflight_checks(
            self.jobs, self.tasks, self.folders, self.faults
        )

    def sound_jobs(self) -> DataFrame:
        """Return the jobs that pass the preflight checks."""
        return self.jobs.join(self.findings(), JOB_KEY, "left_anti")

    def gaps(self) -> DataFrame:
        """Return the build tasks that produced no evidence."""
        return backlog.find_evidence_gaps(self.tasks, self.folders, self.records)

    def pending(self) -> DataFrame:
        """Return the staged attempts that still need to be captured."""
        return backlog.pending_attempts(self.folders, self.records)

    def items(self) -> DataFrame:
        """Return all backlog work items, including those of blocked jobs."""
        return backlog.build_work_items(self.gaps(), self.pending())


def list_runs(jobs: DataFrame, runs: DataFrame, settings: Settings) -> DataFrame:
    """Materialize the runs within each job's lookback window, so history is read only once."""
    return materialize(
        history.filter_runs_in_lookback(runs, jobs, settings), "listed-runs"
    )


def discover(
    jobs: DataFrame,
    listed_runs: DataFrame,
    survey: Survey,
    ledger_records: tuple[DataFrame, DataFrame, DataFrame],
    settings: Settings,
    blocked_jobs: DataFrame | None = None,
) -> Discovery:
    """Build a lazily evaluated ``Discovery`` for the runs returned by ``list_runs``.

    ``ledger_records`` is filtered to those runs at scan time, before any aggregation or join.

    Pass ``blocked_jobs`` if the jobs blocked in the previous sweep are known. Only their registry
    rows are then audited, since the collector's own writes never corrupt rows, and their runs are
    excluded from ``records``.
    """
    tasks = history.extract_task_runs(listed_runs, settings)
    folders = staged.correlate_folders(
        staged.staged_attempts(survey.entries, settings), listed_runs, tasks
    )
    rows_to_audit = ledger_records[0]
    eligible_runs = listed_runs
    if blocked_jobs is not None:
        rows_to_audit = build_key_bloom_filter(blocked_jobs, JOB_KEY)(rows_to_audit)
        eligible_runs = listed_runs.join(blocked_jobs, JOB_KEY, "left_anti")
    errors = backlog.find_registry_errors(rows_to_audit)
    errors = errors if survey.faults is None else errors.union(survey.faults)

    registry, invocations, nodes = map(
        build_key_bloom_filter(eligible_runs, RUN_KEY), ledger_records
    )
    records = backlog.aggregate_attempt_records(
        reconcile.with_terminal_flag(registry, invocations, nodes)
    )
    return Discovery(jobs, listed_runs, errors, tasks, folders, records)
