"""Tests for Python worker memory use and per-row processing cost. All files are synthetic."""

import re
from dataclasses import asdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length

from runledger.functions import tarballs
from runledger.operators import archives
from runledger.operators.staged import filter_entries_by_items
from runledger.plans import recovery
from runledger.queries.collector import create_collector
from runledger.session import materialize
from runledger.settings import MIB
from runledger.sources.ledger import Ledger
from runledger.sources.snapshot import Snapshot
from tests.builders import (
    SETTINGS,
    attempt,
    folder,
    make_df,
    make_manifest_file,
    make_staged_attempt,
)
from tests.comparing import get_operators_above_scans, collect_tuples
from tests.test_sweep import collector, make_jobs_and_runs


def test_unpacking_yields_arrow_batches_of_bounded_size():
    files = [
        {"manifest.json": bytes(MIB), "run_results.json": b"%d" % n} for n in range(21)
    ]
    contents = [*map(tarballs.pack, files), None, b"not a tar"]
    full_batch = pa.record_batch({"content": contents, "number": range(23)})
    input_batches = full_batch[:0], full_batch[:18], full_batch[18:]
    output_batches = list(archives._read_tars(asdict(SETTINGS.limits), input_batches))
    assert max(batch.nbytes for batch in output_batches) < 6 * MIB
    rows = [row for batch in output_batches for row in batch.to_pylist()]
    assert [(row["number"], row["unpacked"]["results"]) for row in rows] == [
        (number, b"%d" % number if number < 21 else None) for number in range(23)
    ]


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Return a session with Spark's default batch size whose Arrow UDFs fail above 6 MiB per batch."""
    session = spark.newSession()
    original_arrow_udf = arrow_udf
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def size_limited_udf(func, result_type=None):
        def call_with_size_check(*columns):
            if sum(column.nbytes for column in columns) > 6 * MIB:
                raise MemoryError("the batch is too large")
            return func(*columns)

        if result_type is None:
            return lambda decorated: size_limited_udf(decorated, func)
        return original_arrow_udf(call_with_size_check, result_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    return session


def test_files_are_packed_in_bounded_batches(small_workers):
    artifacts_df = small_workers.range(16, numPartitions=1).selectExpr(
        f"binary(rpad(string(id), {MIB}, ' ')) AS manifest",
        "binary(string(id)) AS results",
        "string(NULL) AS error_code",
    )
    assert (
        len(
            set(
                collect_tuples(
                    archives.pack_archives(artifacts_df, SETTINGS.limits),
                    "archive_sha256",
                )
            )
        )
        == 16
    )


def test_sweep_rereads_rejected_files_in_bounded_batches(small_workers, tmp_path):
    tasks = range(1, 13)
    truncated_manifest = make_manifest_file(filler="x" * MIB)[:-1]
    listing = [
        entry
        for task in tasks
        for entry in make_staged_attempt(attempt(task), truncated_manifest)
    ]
    summary_df = collector(small_workers, tmp_path, listing).sweep(
        *make_jobs_and_runs(small_workers, *tasks)
    )
    assert collect_tuples(summary_df, "failed", "error_codes") == [
        (12, "ARTIFACT_JSON_INVALID")
    ]


def test_sweep_captures_files_whose_total_size_exceeds_worker_memory(
    small_workers, tmp_path
):
    tasks = range(1, 13)
    large_manifest = make_manifest_file(filler="x" * MIB)
    listing = [
        entry
        for task in tasks
        for entry in make_staged_attempt(attempt(task), large_manifest)
    ]
    artifact_collector = collector(small_workers, tmp_path, listing)
    artifact_collector.sweep(*make_jobs_and_runs(small_workers, *tasks))
    assert (
        collect_tuples(artifact_collector.ledger.registry.read(), "capture_status")
        == [("COMPLETE",)] * 12
    )
    unpacked_df = archives.unpack_archives(
        artifact_collector.ledger.archives.read(), SETTINGS.limits
    )
    assert (
        collect_tuples(unpacked_df.select(length("manifest")))
        == [(len(large_manifest),)] * 12
    )


def test_filtering_staged_entries_evaluates_path_regex_once(
    cluster, small_dir, plan_of
):
    items_df = materialize(
        make_df(cluster, "staging_path string", [(folder(attempt(1)),)])
    )
    filtered_df = filter_entries_by_items(
        Snapshot(cluster, small_dir)["staged_files"], items_df, SETTINGS
    )
    assert plan_of(filtered_df).count("regexp_extract(") == 1


def test_removing_other_attempts_does_not_shuffle_file_content(
    cluster, tmp_path, plan_of
):
    target_entries = make_staged_attempt(attempt(1))
    other_entries = make_staged_attempt(attempt(2))
    listing_df = materialize(
        make_df(cluster, "staged_files", target_entries + other_entries)
    )
    items_df = materialize(
        make_df(cluster, "staging_path string", [(folder(attempt(1)),), (None,)])
    )
    staging = Ledger(cluster, str(tmp_path)).own_staging(listing_df)
    staging.remove(make_df(cluster, "staged_files", other_entries))
    (operators,) = get_operators_above_scans(
        plan_of(staging.files(items_df, SETTINGS)), "content#"
    )
    assert not any("Exchange" in operator for operator in operators)
    assert staging.files(items_df, SETTINGS).count() == 2

    staging.remove(make_df(cluster, "staged_files", target_entries[:1]))
    assert collect_tuples(staging.files(items_df, SETTINGS), "path") == [
        (target_entries[1]["path"],)
    ]


def get_first_node_operator(plan):
    """Return the first join, sort or aggregate operator above the ``node_results`` scan."""
    (operators,) = get_operators_above_scans(plan, r"\.node_results\[")
    return next(
        operator
        for operator in operators
        if re.match(r"\w*(Join|Sort|Aggregate)", operator)
    )


def test_restore_applies_bloom_filter_at_node_scan(cluster, small_dir, written_plans):
    recovery.restore_node_facts(Ledger.copy_of(Snapshot(cluster, small_dir)), SETTINGS)
    (plan,) = (plan for target, plan in written_plans if "/missing-facts-" in target)
    assert "filter_word" in get_first_node_operator(plan)


def test_cleanup_applies_bloom_filter_at_node_scan(cluster, small_dir, written_plans):
    tables = Snapshot(cluster, small_dir)
    create_collector(tables).clean(tables["monitored_jobs"])
    (plan,) = (
        plan for target, plan in written_plans if re.search(r"/cleanup-\w+$", target)
    )
    assert "filter_word" in get_first_node_operator(plan)


def test_merge_finds_affected_partitions_without_sorting_nodes(
    cluster, small_dir, plan_of, monkeypatch
):
    tables, plans = Snapshot(cluster, small_dir), []
    nodes_table = Ledger.copy_of(tables, ["node_results"]).nodes
    source_df = tables["node_results"]
    monkeypatch.setattr(
        type(source_df), "collect", lambda df: plans.append(plan_of(df)) or []
    )
    nodes_table.touched_by(source_df)
    assert get_first_node_operator(*plans).startswith("HashAggregate")
