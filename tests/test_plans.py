"""Tests for physical plan properties that matter at scale."""

import re
from importlib.metadata import distributions
from importlib.util import find_spec

import pytest
from pyspark.sql.functions import lit, udf

from runledger.operators import backlog, history, staged
from runledger.queries import collector, discovery, evidence, health, models, trends
from runledger.session import materialize
from runledger.sources.ledger import Ledger
from runledger.sources.snapshot import Snapshot
from tests.comparing import get_operators_above_scans


@pytest.mark.parametrize(
    "query",
    [
        models.check_unique,
        discovery.sweep_preflight,
        discovery.evidence_gaps,
        discovery.pending_attempts,
        discovery.staging_folder_audit,
        evidence.node_facts,
        evidence.failure_cause_summary,
        health.node_health,
        health.evidence_coverage,
        health.latest_invocations,
        health.attempt_lookup,
        health.compare_nodes,
        health.deployment_verification,
        health.archive_integrity_audit,
        trends.flaky_nodes,
        trends.active_node_estimates,
    ],
)
def test_plan_avoids_single_partitions_cross_joins_and_python_udfs(
    cluster, small_dir, plan_of, written_plans, query
):
    plan = plan_of(query(cluster, small_dir)) + "".join(
        plan for _, plan in written_plans
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
    # Only size-bounded key filters are broadcast. Only rejected documents are reparsed in Python.
    assert all("filter_word" in join for join in re.findall("Broadcast.*Join.*", plan))
    assert all("json_outline(refused" in call for call in re.findall("Python.*", plan))


def test_max_lookback_is_pushed_down_to_history_scan(cluster, small_dir, plan_of):
    tables = Snapshot(cluster, small_dir)
    jobs = tables["monitored_jobs"].withColumn("lookback_days", lit(70))
    plan = plan_of(
        history.filter_runs_in_lookback(tables["job_runs"], jobs, tables.settings)
    )
    assert (
        f"GreaterThanOrEqual(start_time,{tables.settings.now_millis - 70 * 86_400_000})"
        in plan
    )


def test_discovery_filters_facts_at_scan_and_does_not_rescan_history(
    cluster, small_dir, plan_of
):
    plan = plan_of(discovery.evidence_gaps(cluster, small_dir))
    assert "job_runs.parquet" not in plan
    for table in ("invocations", "node_results"):
        ops = re.findall(
            r"\w*(?:Join|Exchange|Aggregate).*", plan.partition(f"/{table}.parq")[0]
        )
        assert re.match("BroadcastHashJoin.*filter_word", ops[-1])


def test_pending_attempts_prunes_content_column(cluster, small_dir, plan_of):
    assert "content" not in plan_of(discovery.pending_attempts(cluster, small_dir))


def test_each_document_is_parsed_once_in_the_jvm_after_one_shuffle(
    cluster, small_dir, plan_of, written_plans
):
    result_plan = plan_of(evidence.node_facts(cluster, small_dir))
    plan = written_plans[0][1] + result_plan
    assert (plan.count("parseJson(concat"), plan.count("Exchange")) == (2, 1)
    assert "Python" not in plan
    assert all(
        "IsNotNull(refused)" in later_plan for _, later_plan in written_plans[1:]
    )


def test_sweep_and_views_do_not_shuffle_ledger_tables(
    cluster, small_dir, plan_of, written_plans
):
    tables = Snapshot(cluster, small_dir)
    sweeper = collector.create_collector(tables)
    sweeper.sweep(tables["monitored_jobs"], tables["job_runs"])
    namespace = sweeper.ledger.namespace.name
    view_plans = [
        plan_of(cluster.table(f"{namespace}.{v}"))
        for v in ("run_health", "node_health")
    ]
    # Match the write targets of discovery, cleanup and every merge.
    pattern = (
        r"/records-|/cleanup-\w+$|\.(capture_registry|invocations|node_results)_\d"
    )
    plans = view_plans + [
        plan for target, plan in written_plans if re.search(pattern, target)
    ]
    scans = [
        ops
        for plan in plans
        for ops in get_operators_above_scans(plan, f"{namespace}\\.")
    ]
    assert len(scans) >= 14
    for ops in scans:
        assert "Exchange" not in " ".join(op.split()[0][:20] for op in ops)


def test_each_archive_is_packed_once(cluster, small_dir, plan_of):
    assert plan_of(evidence.archive_pack(cluster, small_dir)).count("gzip_tar(") == 1


def test_batch_folders_are_filtered_before_content_is_shuffled(
    cluster, small_dir, tmp_path, plan_of
):
    tables = Snapshot(cluster, small_dir)
    staging = Ledger(cluster, str(tmp_path)).own_staging(tables["staged_files"])
    staging.remove(tables["staged_files"].filter("entry_type = 'symlink'"))
    items = materialize(discovery.discover_from_snapshot(tables).pending())
    files = staging.files(items, tables.settings)
    lines = plan_of(
        staged.read_staged_pairs(files, tables.settings, items)
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if re.search("FileScan.*content", line)
    )
    ops_above_scan = [
        line for line in lines[:scan_index] if re.search("Join|Exchange", line)
    ]
    assert re.search("BroadcastHashJoin.*LeftSemi", ops_above_scan[-1])


def test_timeline_cutoff_is_pushed_down_to_scan(cluster, small_dir, plan_of):
    plan = plan_of(health.job_run_health(cluster, small_dir))
    assert "GreaterThanOrEqual(period_start_time" in plan


def test_per_job_batch_limit_is_applied_before_shuffle(cluster, small_dir, plan_of):
    discovered = discovery.discover_from_snapshot(Snapshot(cluster, small_dir))
    plan = plan_of(backlog.select_sweep_batch(discovered.items(), discovered.jobs))
    assert re.search("WindowGroupLimit.*100, Partial", plan)


def test_package_is_not_importable_on_test_workers(spark):
    if any(distributions(name="runledger")):
        pytest.skip("the package is installed, so every worker finds it")
    is_importable = udf(lambda: find_spec("runledger") is not None, "boolean")
    assert not spark.range(1).select(is_importable()).first()[0]
