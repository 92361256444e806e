"""Build data models, collect evidence of builds and query their health."""

import sys
from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import UTC, datetime
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from runledger.errors import LedgerError
from runledger.operators import fact_audit, staged
from runledger.plans import recovery
from runledger.plans.build import Warehouse, build
from runledger.plans.export import export_evidence
from runledger.plans.project import ANALYTICS, DAILY_SELECTION
from runledger.plans.sweep import Collector, raise_unless_succeeded
from runledger.plans.views import Timelines, publish_health_views
from runledger.queries import collector, discovery, evidence, health, models, trends
from runledger.schemas import ATTEMPT_KEY, RECORD_TABLES, TASK_KEY
from runledger.session import build_session, discarding_intermediates
from runledger.settings import Settings
from runledger.sources.layout import Layout
from runledger.sources.ledger import Ledger
from runledger.sources.snapshot import Snapshot
from runledger.sources.staging import FolderStaging, stage_files

QUERIES = {
    name: query
    for module in (models, discovery, evidence, collector, health, trends)
    for name, query in getmembers(module, isfunction)
    if not name.startswith("_") and "data_dir" in signature(query).parameters
}


def main(arguments: list[str] | None = None) -> int:
    """Run one command. The exit status is 1, after all writes, if the job left something undone."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with discarding_intermediates(spark):
            options.run(spark, options)
    except LedgerError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build(spark: SparkSession, options: Namespace) -> None:
    """Load seeds, build and test the selected models, and stage the build's two files."""
    settings = Settings(staging_root=options.staging_root)
    numbers = dict(zip(ATTEMPT_KEY, options.attempt or ()))
    if any(number < (1 if name in TASK_KEY else 0) for name, number in numbers.items()):
        raise LedgerError("RUN_IDENTIFIER_INVALID")
    project = ANALYTICS.select(options.select)
    result = build(project, Warehouse(spark, options.warehouse), options.seeds)
    if options.attempt:
        stage_files(
            spark, settings.staging_root, tuple(options.attempt), result.files(settings)
        )
    _output_result(result.to_frame(spark), options)
    result.raise_unless_succeeded()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Start a ledger from the registry, facts and archives of a snapshot or an export."""
    _create_ledger(spark, options).load(Snapshot(spark, options.inputs))


def _sweep(spark: SparkSession, options: Namespace) -> None:
    """Capture finished builds within each job's budget, clean up and refresh the health views."""
    sweeper, jobs, runs = _create_collector_with_inputs(spark, options)
    summary = sweeper.sweep(jobs, runs)
    _output_result(summary, options)
    raise_unless_succeeded(summary, jobs)


def _drain(spark: SparkSession, options: Namespace) -> None:
    """Work off the whole backlog after an outage."""
    sweeper, jobs, runs = _create_collector_with_inputs(spark, options)
    _output_result(
        sweeper.drain(jobs, runs).select(*ATTEMPT_KEY, "work_kind", "sweep_number"),
        options,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Capture staged attempts that are older than their job's lookback."""
    _output_result(
        recovery.backfill_staging(*_create_collector_with_inputs(spark, options)),
        options,
    )


def _reprocess(spark: SparkSession, options: Namespace) -> None:
    """Release the quarantined attempts that pass with the schemas accepted now."""
    _output_result(
        recovery.reprocess_quarantine(
            _create_ledger(spark, options), _build_settings(options)
        ),
        options,
    )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Recover missing node facts from the archives."""
    _output_result(
        recovery.restore_node_facts(
            _create_ledger(spark, options), _build_settings(options)
        ),
        options,
    )


def _recover(spark: SparkSession, options: Namespace) -> None:
    """After a long outage: restore, drain, backfill and reprocess in turn."""
    sweeper, jobs, runs = _create_collector_with_inputs(spark, options)
    sweeper.publish()
    repairs = recovery.plan_outage_recovery(sweeper, jobs, runs)
    counts = [(name, repair().count()) for name, repair in repairs.items()]
    _output_result(
        spark.createDataFrame(counts, "repair string, handled_rows long"), options
    )


def _audit_facts(spark: SparkSession, options: Namespace) -> None:
    """Hold the stored facts against the archives that they were taken from."""
    ledger = _create_ledger(spark, options)
    builds = fact_audit.parse_archived_builds(
        ledger.archives.read(), _build_settings(options)
    )
    _output_result(
        fact_audit.audit_fact_integrity(builds, *ledger.records()[1:]), options
    )


def _audit_staging(spark: SparkSession, options: Namespace) -> None:
    """Size the run, repair and task folders of a staging tree, or list its attempts."""
    settings = Settings(staging_root=options.staging_root)
    audit = staged.staged_attempts if options.attempts else staged.folder_audit
    _output_result(
        audit(FolderStaging(spark, settings.staging_root).listing(), settings), options
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Copy the monitored jobs' evidence to a new folder, verify the copy and list what it holds."""
    jobs = Snapshot(spark, options.inputs)["monitored_jobs"]
    _output_result(
        export_evidence(
            _create_ledger(spark, options), jobs, options.to, _build_settings(options)
        ),
        options,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement over the tables and health views of a ledger."""
    namespace = _create_ledger(spark, options).namespace
    source = Timelines(Snapshot(spark, options.inputs), _build_settings(options))
    publish_health_views(
        namespace, [f"{namespace.name}.{t}" for t in RECORD_TABLES], source
    )
    reader = spark.newSession()
    reader.catalog.setCurrentDatabase(namespace.name)
    _output_result(reader.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a snapshot folder, which is left unchanged."""
    _output_result(QUERIES[options.name](spark, options.inputs), options)


def _build_settings(options: Namespace) -> Settings:
    settings = Settings(options.now, options.staging_root, options.evidence_root)
    return replace(
        settings,
        manifest_schemas=(*settings.manifest_schemas, *options.manifest_schema),
        results_schemas=(*settings.results_schemas, *options.results_schema),
    )


def _create_ledger(spark: SparkSession, options: Namespace) -> Ledger:
    layout = Layout(options.buckets, options.period_days, options.digest_chars)
    return Ledger(spark, options.ledger, options.namespace, layout)


def _create_collector_with_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[Collector, DataFrame, DataFrame]:
    settings = _build_settings(options)
    ledger = _create_ledger(spark, options)
    inputs = Snapshot(spark, options.inputs)
    if options.listed_staging:
        staging = ledger.own_staging(inputs["staged_files"])
    else:
        staging = FolderStaging(spark, settings.staging_root)
    sweeper = Collector(ledger, staging, settings, inputs)
    return sweeper, inputs["monitored_jobs"], inputs["job_runs"]


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    output, inputs, staging, ledger = (ArgumentParser(add_help=False) for _ in range(4))
    output.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, help="rows to print without --out"
    )
    inputs.add_argument(
        "--inputs", required=True, help="folder with a <table>.parquet per table"
    )
    staging.add_argument("--staging-root", default=Settings.staging_root)
    ledger.add_argument("--ledger", required=True, help="folder of the ledger's tables")
    ledger.add_argument(
        "--namespace", default="runledger", help="of its tables and views"
    )
    for name, default in vars(Layout()).items():
        flag = f"--{name.replace('_', '-')}"
        ledger.add_argument(
            flag, type=int, default=default, help="layout of a new ledger"
        )
    ledger.add_argument("--evidence-root", default=Settings.evidence_root)
    ledger.add_argument("--now", type=datetime.fromisoformat, default=datetime.now(UTC))
    for flag in ("--manifest-schema", "--results-schema"):
        ledger.add_argument(
            flag, action="append", default=[], help="also accept this version"
        )
    ledger.add_argument(
        "--listed-staging",
        action="store_true",
        help="read the staged_files table, not the tree",
    )

    parser = ArgumentParser(prog="runledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__[1:].replace("_", "-")
        added = commands.add_parser(name, parents=[*parents, output], help=run.__doc__)
        added.set_defaults(run=run)
        return added

    builder = command(_build, staging)
    builder.add_argument(
        "--seeds", required=True, help="folder with a <seed>.csv per seed"
    )
    builder.add_argument(
        "--warehouse", required=True, help="folder of the built tables"
    )
    builder.add_argument(
        "--select", nargs="*", default=DAILY_SELECTION, metavar="MODEL"
    )
    builder.add_argument("--attempt", nargs=6, type=int, metavar=tuple(ATTEMPT_KEY))
    for run in (_sweep, _drain, _backfill, _recover):
        command(run, inputs, staging, ledger)
    for run in (_reprocess, _restore, _audit_facts):
        command(run, staging, ledger)
    command(_load, inputs, ledger)
    command(_audit_staging, staging).add_argument("--attempts", action="store_true")
    command(_export, inputs, staging, ledger).add_argument(
        "--to", required=True, help="new folder"
    )
    command(_sql, inputs, staging, ledger).add_argument("statement")
    command(_query, inputs).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME"
    )
    return parser
