"""Compare the JSON, archive and sweep queries with a single-machine reference implementation."""

import io
import tarfile
from collections import Counter, defaultdict

import pytest

from runledger.queries import collector, evidence
from runledger.schemas import ATTEMPT_KEY, INVOCATION_KEY, JOB_KEY, NODE_KEY_COLUMNS
from tests import brute_force as slow
from tests.brute_force import key, select_columns
from tests.builders import NOW
from tests.comparing import assert_same_rows, collect_dicts, query_relation


def invocation_facts(data_dir):
    return [
        attempt | pair.invocation() for attempt, pair in slow.get_valid_pairs(data_dir)
    ]


def node_facts(data_dir):
    return [
        attempt | node
        for attempt, pair in slow.get_valid_pairs(data_dir)
        for node in pair.nodes()
    ]


def compute_bfs_levels(edges, start_nodes):
    """Yield ``(node, distance)`` for reachable nodes, breadth first, excluding ``start_nodes``."""
    visited, frontier, distance = set(start_nodes), set(start_nodes), 0
    while (
        frontier := {node for source in frontier for node in edges.get(source, ())}
        - visited
    ):
        visited, distance = visited | frontier, distance + 1
        yield from ((node, distance) for node in frontier)


@pytest.fixture(scope="module")
def scans(spark, data_dir):
    """Map each archive path to its scan result and content.

    Archives that pass the scan also get ``members`` and ``files`` (manifest and run results).
    """
    scans_by_path = {
        row["path"]: row
        for row in collect_dicts(evidence.archive_scan(spark, data_dir))
    }
    for archive in query_relation(data_dir, "evidence_archives"):
        scan = scans_by_path[archive["path"]]
        scan["content"] = archive["content"]
        if not scan["error_code"]:
            with tarfile.open(fileobj=io.BytesIO(archive["content"])) as tar:
                scan["members"] = {
                    m.name: tar.extractfile(m).read() for m in tar if m.isfile()
                }
            by_basename = {
                name.split("/")[-1]: file for name, file in scan["members"].items()
            }
            scan["files"] = (
                by_basename["manifest.json"],
                by_basename["run_results.json"],
            )
    return scans_by_path


@pytest.mark.parametrize(
    "query, verdict",
    [
        (evidence.validate_artifact_headers, "header_error"),
        (evidence.validate_artifacts, "error"),
    ],
)
def test_validation(spark, data_dir, query, verdict):
    expected = [
        select_columns(attempt, *ATTEMPT_KEY)
        | {"error_code": getattr(attempt["pair"], verdict)}
        for attempt in slow.staged_attempts(data_dir).values()
        if attempt["pair"]
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_facts(spark, data_dir):
    nodes = node_facts(data_dir)
    phases = [
        select_columns(
            n, *ATTEMPT_KEY, "unique_id", "compile_seconds", "execute_seconds"
        )
        for n in nodes
    ]
    assert_same_rows(
        evidence.invocation_facts(spark, data_dir), invocation_facts(data_dir)
    )
    assert_same_rows(evidence.node_facts(spark, data_dir), nodes)
    assert_same_rows(evidence.phase_timings(spark, data_dir), phases)


def test_archive_pack(spark, data_dir):
    expected = []
    for attempt in slow.staged_attempts(data_dir).values():
        if files := attempt["files"]:
            archive = slow.build_archive(files)
            stats = {
                "file_count": len(files),
                "total_uncompressed_bytes": sum(map(len, files.values())),
                "tar_bytes": int.from_bytes(archive[-4:], "little"),
                "archive_bytes": len(archive),
                "archive_sha256": slow.sha256(archive),
            }
            expected.append(select_columns(attempt, *ATTEMPT_KEY) | stats)
    assert_same_rows(evidence.archive_pack(spark, data_dir), expected)


def test_archive_scan_reports_member_count_size_and_hashes(scans):
    for scan in scans.values():
        stats = [scan[name] for name in list(scan)[2:6]]
        if scan["error_code"]:
            assert stats == [None] * 4
        else:
            sizes = [len(file) for file in scan["members"].values()]
            assert stats == [len(sizes), sum(sizes), *map(slow.sha256, scan["files"])]


def test_capture_outcomes_and_collisions(spark, data_dir):
    assert_same_rows(
        evidence.capture_outcomes(spark, data_dir),
        slow.compute_capture_outcomes(data_dir),
    )
    assert_same_rows(
        evidence.hash_collisions(spark, data_dir), slow.find_hash_collisions(data_dir)
    )


def test_archive_sink(spark, data_dir, scans):
    collision_keys = {key(row) for row in slow.find_hash_collisions(data_dir)}
    expected = []
    for row in slow.compute_capture_outcomes(data_dir):
        if row["archive_path"] and key(row) not in collision_keys:
            stored = scans.get(row["archive_path"])
            is_intact = (
                not stored or slow.sha256(stored["content"]) == row["archive_sha256"]
            )
            write_result = {
                "zone": "raw" if row["capture_status"] == "COMPLETE" else "quarantine",
                "action": (
                    "WRITTEN"
                    if not stored
                    else "UNCHANGED" if is_intact else "COLLISION"
                ),
                "verified": is_intact,
            }
            expected.append(
                select_columns(row, *ATTEMPT_KEY, "archive_path") | write_result
            )
    assert_same_rows(collector.archive_sink(spark, data_dir), expected)


def test_registry_upsert(spark, data_dir):
    stored = query_relation(data_dir, "capture_registry")
    outcomes = slow.compute_capture_outcomes(data_dir)
    merged = slow.merge(stored, outcomes, ATTEMPT_KEY, slow.may_replace)
    expected = [row | {"action": action} for row, action in merged]
    assert_same_rows(collector.registry_upsert(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, table, facts, keys",
    [
        (collector.invocation_upsert, "invocations", invocation_facts, INVOCATION_KEY),
        (collector.node_upsert, "node_results", node_facts, NODE_KEY_COLUMNS),
    ],
)
def test_fact_upserts(spark, data_dir, query, table, facts, keys):
    source = [fact | {"ingested_at": NOW} for fact in facts(data_dir)]
    assert_same_rows(
        query(spark, data_dir),
        slow.get_merged_rows(query_relation(data_dir, table), source, keys),
    )


def test_staging_backfill(spark, data_dir):
    registered_keys = {key(row) for row in query_relation(data_dir, "capture_registry")}
    reference = slow.ReferenceSweep(
        data_dir, slow.find_overdue_items(data_dir), clean=False
    )
    node_counts = Counter(key(row, INVOCATION_KEY) for row in reference.nodes)
    expected = [
        select_columns(
            row,
            *INVOCATION_KEY,
            "upstream_result_state",
            "capture_status",
            "capture_error_code",
        )
        | {"node_rows": node_counts[key(row, INVOCATION_KEY)]}
        for row in reference.registry
        if key(row) not in registered_keys
    ]
    assert_same_rows(collector.staging_backfill(spark, data_dir), expected)


def test_quarantine_reprocess(spark, data_dir):
    expected = slow.ReferenceSweep(data_dir, [], clean=False).reprocess()
    assert_same_rows(collector.quarantine_reprocess(spark, data_dir), expected)


def test_restore_facts_from_archives(spark, data_dir):
    expected = slow.ReferenceSweep(data_dir, [], clean=False).restore()
    assert_same_rows(collector.restore_facts_from_archives(spark, data_dir), expected)


def test_fact_integrity_audit(spark, data_dir):
    def differs(stored_row, expected_row):
        columns = expected_row.keys() - {"parser_version"}
        float_columns = {
            name for name in columns if isinstance(expected_row[name], float)
        }
        approx = {
            name: pytest.approx(expected_row[name], abs=5e-7, rel=0)
            for name in float_columns
        }
        return (
            select_columns(stored_row, *columns)
            != select_columns(expected_row, *columns) | approx
        )

    stored, expected = defaultdict(list), []
    for table in ("invocations", "node_results"):
        for row in query_relation(data_dir, table):
            stored[table, key(row, INVOCATION_KEY)].append(row)
    for build, pair in slow.iter_archived_builds(data_dir):
        build |= select_columns(pair.invocation(), "invocation_id")
        invocations = stored["invocations", key(build, INVOCATION_KEY)]
        nodes = stored["node_results", key(build, INVOCATION_KEY)]
        expected_nodes = {node["unique_id"]: node for node in pair.nodes()}
        node_counts = Counter(node["unique_id"] for node in nodes)
        changed_ids = {
            n["unique_id"]
            for n in nodes
            if differs(n, expected_nodes.get(n["unique_id"], {}))
        }
        verdict = ["MISSING", "EQUAL", "REPEATED"][min(len(invocations), 2)]
        if any(differs(row, pair.invocation()) for row in invocations):
            verdict = "CHANGED"
        findings = {
            "missing_nodes": len(expected_nodes.keys() - node_counts),
            "extra_nodes": len(node_counts.keys() - expected_nodes),
            "changed_nodes": len(changed_ids),
            "repeated_nodes": sum(count > 1 for count in node_counts.values()),
        }
        passed = verdict == "EQUAL" and not any(findings.values())
        outcome = {
            "invocation_verdict": verdict,
            "expected_nodes": len(expected_nodes),
            "passed": passed,
        }
        expected.append(build | findings | outcome)
    assert {row["passed"] for row in expected} == {True, False}
    assert_same_rows(evidence.fact_integrity_audit(spark, data_dir), expected)


def test_node_ancestors(spark, data_dir):
    oldest_first = sorted(
        slow.get_valid_pairs(data_dir),
        key=lambda p: (p[1].invocation()["generated_at"], key(p[0])),
    )
    latest_parents_by_job = {
        key(attempt, JOB_KEY): pair.parents() for attempt, pair in oldest_first
    }
    expected = [
        dict(zip(JOB_KEY, job))
        | {"unique_id": node, "ancestor_id": ancestor, "distance": distance}
        for job, parents in latest_parents_by_job.items()
        for node in parents
        for ancestor, distance in compute_bfs_levels(parents, [node])
    ]
    assert_same_rows(evidence.node_ancestors(spark, data_dir), expected)


def test_failure_impact(spark, data_dir):
    expected = []
    for attempt, pair in slow.get_valid_pairs(data_dir):
        parents, nodes = pair.parents(), {
            node["unique_id"]: node for node in pair.nodes()
        }
        skipped = {name for name, node in nodes.items() if node["status"] == "skipped"}
        for name in (
            name
            for name in nodes
            if slow.STATUS_TO_CLASS[nodes[name]["status"]] == "failed"
        ):
            parent_ids = set().union(*parents.values())
            children = {
                p: [child for child in parents if p in parents[child]]
                for p in parent_ids
            }
            start_nodes = (
                parents[name] if nodes[name]["resource_type"] == "test" else [name]
            )
            downstream = {
                node: depth
                for node, depth in compute_bfs_levels(children, start_nodes)
                if node != name
            }
            impact = {
                "unique_id": name,
                "downstream_nodes": len(downstream),
                "skipped_downstream": len(skipped & downstream.keys()),
                "max_distance": max(downstream.values(), default=0),
            }
            expected.append(attempt | impact)
    assert_same_rows(evidence.failure_impact(spark, data_dir), expected)


def test_critical_path(spark, data_dir):
    expected = []
    for attempt, pair in slow.get_valid_pairs(data_dir):
        weights = {
            node["unique_id"]: node["execution_seconds"] for node in pair.nodes()
        }
        parents, finish_times = defaultdict(set, pair.parents()), {}
        pending = set(weights).union(parents, *parents.values())
        while ready := {node for node in pending if not parents[node] & pending}:
            for node in ready:
                finish_times[node] = weights.get(node, 0.0) + max(
                    map(finish_times.get, parents[node]), default=0
                )
            pending -= ready
        metrics = {
            "total_seconds": float(sum(weights.values())),
            "critical_seconds": (
                None if pending else max(finish_times.values(), default=0.0)
            ),
            "has_cycle": bool(pending),
        }
        expected.append(attempt | metrics)
    assert_same_rows(evidence.critical_path(spark, data_dir), expected)
