"""Export job evidence before a decommission or legal hold, and build an inventory of the export."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from runledger.functions import paths
from runledger.operators import audits, reports
from runledger.schemas import JOB_KEY, RECORD_TABLES
from runledger.session import run_concurrently
from runledger.settings import Settings
from runledger.sources.ledger import Ledger
from runledger.sources.snapshot import Snapshot


def export_evidence(
    ledger: Ledger | Snapshot, jobs: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Copy the jobs' rows and archives, unchanged, to a new directory and return its inventory.

    Writes one Parquet table per ledger table, plus one for the inventory. Files are sorted by job
    to enable data skipping when reading a single job. An archive is assigned to the job in its
    path, even if it is corrupt or unregistered. Audit issues are counted but never fail the export.
    """
    owner_columns = paths.parse_owner_ids(col("path"), settings.evidence_root)
    tables = {name: (ledger[name], "job_run_id") for name in RECORD_TABLES}
    tables["evidence_archives"] = (
        ledger["evidence_archives"].withColumns(owner_columns),
        "path",
    )

    def write_table(name: str, df: DataFrame, *range_columns: str) -> DataFrame:
        sorted_df = df.repartitionByRange(
            *JOB_KEY, *range_columns
        ).sortWithinPartitions(*JOB_KEY)
        sorted_df.write.parquet(f"{output_dir}/{name}.parquet")
        return ledger.spark.read.schema(df.schema).parquet(
            f"{output_dir}/{name}.parquet"
        )

    writes = (
        partial(write_table, name, df.join(jobs, JOB_KEY, "left_semi"), range_column)
        for name, (df, range_column) in tables.items()
    )
    return write_table(
        "inventory",
        build_inventory(jobs, *run_concurrently(ledger.spark, *writes), settings),
    )


def build_inventory(
    jobs: DataFrame,
    registry: DataFrame,
    invocations: DataFrame,
    nodes: DataFrame,
    archives: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count each job's exported data, intact and missing archives, and unresolved registry rows."""
    audited_archives = audits.verify_archive_integrity(
        archives, registry, settings, owner=JOB_KEY
    )
    registered_paths = (
        registry.select(*JOB_KEY, col("archive_path").alias("path")).dropna().distinct()
    )
    missing_archives = registered_paths.join(
        archives.select(*registered_paths.columns),
        registered_paths.columns,
        "left_anti",
    )
    one = lit(1)
    metric_specs = [
        (jobs, {}),
        (registry, {"registry_rows": one}),
        (invocations, {"invocation_rows": one}),
        (nodes, {"node_rows": one}),
        (
            audited_archives,
            {
                "archives": one,
                "archive_bytes": col("actual_bytes"),
                "intact_archives": expr("int(verdict = 'INTACT')"),
            },
        ),
        (missing_archives, {"absent_archives": one}),
        (registry.filter(reports.is_unresolved()), {"unresolved": one}),
    ]
    metric_dfs = (
        df.withColumns(metrics).select(*JOB_KEY, *metrics)
        for df, metrics in metric_specs
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in combined.drop(*JOB_KEY).columns
    )
    return combined.groupBy(*JOB_KEY).agg(*totals)
