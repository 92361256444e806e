"""Tests for artifact validation order and fact extraction. Malformed documents are synthetic."""

import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import sha2

from runledger import schemas
from runledger.operators import artifacts, causes, lineage
from tests.builders import (
    MANIFEST_V12,
    RESULTS_V6,
    FAKE_SECRET,
    SETTINGS,
    attempt,
    make_df,
    make_manifest_file,
    make_metadata,
    result,
    make_results_file,
)
from tests.comparing import collect_dicts, collect_tuples

MANIFEST = make_manifest_file()
RESULTS = make_results_file()
JSON = "ARTIFACT_JSON_INVALID"
STRUCTURE = "ARTIFACT_STRUCTURE_INVALID"
FIELD = "ARTIFACT_FIELD_INVALID"
TIME = "ARTIFACT_TIMESTAMP_INVALID"
T0 = "2026-01-01T00:00:00Z"


def make_pair_with_results(*results):
    return MANIFEST, make_results_file(results=list(results))


def make_pair_with_metadata(**overrides):
    return MANIFEST, make_results_file(metadata=make_metadata(RESULTS_V6, **overrides))


def make_timing(started_at, completed_at, name="execute"):
    return {"name": name, "started_at": started_at, "completed_at": completed_at}


def parse_test_pairs(spark, pairs, **parse_options):
    rows = [
        (*attempt(task_run_id).values(), *pair)
        for task_run_id, pair in enumerate(pairs)
    ]
    pairs = make_df(
        spark, f"{schemas.ATTEMPT_KEY_SCHEMA}, manifest binary, results binary", rows
    )
    return artifacts.parse_pairs(pairs, SETTINGS, **parse_options)


def collect_node_facts(spark, results, *columns):
    """Return the given node fact columns for each result, in input order."""
    indexed_results = [
        entry | {"unique_id": f"{index:03d}"} for index, entry in enumerate(results)
    ]
    facts_df = artifacts.extract_node_facts(
        parse_test_pairs(spark, [make_pair_with_results(*indexed_results)])
    )
    return [row[1:] for row in collect_tuples(facts_df, "unique_id", *columns)]


def make_pair_from_graph(parents, statuses=None, seconds=None):
    nodes = {
        name: {
            "resource_type": "test" if name[0] == "t" else "model",
            "depends_on": {"nodes": parent_ids},
        }
        for name, parent_ids in parents.items()
    }
    results = [result(name, status) for name, status in (statuses or {}).items()]
    results += [
        result(name, execution_time=duration)
        for name, duration in (seconds or {}).items()
    ]
    return make_manifest_file(nodes=nodes), make_results_file(results=results)


PARSE_CASES = {
    "sound": ((b" \n" + MANIFEST + b"\r\n", RESULTS), None),
    "no results": (make_pair_with_results(), None),
    "repeated key": ((MANIFEST, b'{"results": 5,' + RESULTS[1:]), None),
    "repeated key, bad last": (
        (MANIFEST, RESULTS[:-1] + b', "results": 5}'),
        STRUCTURE,
    ),
    "empty file": ((b"", RESULTS), JSON),
    "cut off": ((MANIFEST, RESULTS[:-1]), JSON),
    "trailing text": ((MANIFEST + b" done", RESULTS), JSON),
    "trailing bracket": ((MANIFEST + b"]", RESULTS), JSON),
    "trailing value": ((MANIFEST + b', "x"]', RESULTS), JSON),
    "bad UTF-8": ((MANIFEST.replace(b"spark", b"sp\xffrk"), RESULTS), JSON),
    "null document": ((b"null", RESULTS), STRUCTURE),
    "manifest before results": ((b"[]", b"{"), STRUCTURE),
    "metadata is text": (
        (make_manifest_file(metadata="{}"), RESULTS),
        "ARTIFACT_METADATA_MISSING",
    ),
    "key in upper case": (
        (MANIFEST.replace(b'"nodes"', b'"NODES"'), RESULTS),
        STRUCTURE,
    ),
    "version is a number": (make_pair_with_metadata(dbt_schema_version=6), FIELD),
    "version before id": (
        make_pair_with_metadata(dbt_schema_version=MANIFEST_V12, invocation_id=""),
        "UNSUPPORTED_ARTIFACT_SCHEMA",
    ),
    "long id": (make_pair_with_metadata(invocation_id="x" * 129), FIELD),
    "other id": (
        make_pair_with_metadata(invocation_id="First"),
        "INVOCATION_ID_MISMATCH",
    ),
    "nodes is an array": ((make_manifest_file(nodes=[]), RESULTS), STRUCTURE),
    "result is null": (make_pair_with_results(result(), None), STRUCTURE),
    "result is empty": (make_pair_with_results({}), FIELD),
    "longest node id": (make_pair_with_results(result("\U0001f600" * 1024)), None),
    "overlong node id": (make_pair_with_results(result("x" * 1025)), FIELD),
    "repeat before its status": (
        make_pair_with_results(result(), result(status=7)),
        "DUPLICATE_NODE_RESULT",
    ),
    "status before a repeat": (
        make_pair_with_results(result(status=" pass"), result()),
        "UNSUPPORTED_NODE_STATUS",
    ),
    "time before a repeat": (
        make_pair_with_results(result(timing=[make_timing("2026", T0)]), result()),
        TIME,
    ),
    "no such day": (
        make_pair_with_results(
            result(timing=[make_timing(T0, "2026-02-30T00:00:00Z", "compile")])
        ),
        TIME,
    ),
    "no such offset": (
        make_pair_with_results(
            result(timing=[make_timing(T0, "2026-01-01T00:00:00+24:00")])
        ),
        TIME,
    ),
    "bad time beside a null": (
        make_pair_with_results(result(timing=[make_timing("soon", None)])),
        None,
    ),
    "bad time in a later entry": (
        make_pair_with_results(
            result(timing=[make_timing(T0, T0), make_timing("a", "b")])
        ),
        None,
    ),
    "generated_at is absent": (
        make_pair_with_metadata(generated_at=None, dbt_version=None),
        FIELD,
    ),
    "generated_at before version": (
        make_pair_with_metadata(generated_at="today", dbt_version=None),
        TIME,
    ),
    "version is absent": (make_pair_with_metadata(dbt_version=None), FIELD),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    parsed_df = parse_test_pairs(spark, [pair for pair, _ in PARSE_CASES.values()])
    return dict(
        zip(
            PARSE_CASES,
            collect_tuples(parsed_df, "task_run_id", "validation_error"),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", PARSE_CASES)
def test_reports_first_validation_error(verdicts, case):
    assert verdicts[case][1] == PARSE_CASES[case][1]


def test_numbers_are_never_coerced(spark):
    values = [3, -1, 2**63 - 1, 2**63, 1.0, "1", True, None, [1]]
    results = [
        result(
            execution_time=value,
            failures=value,
            adapter_response={"rows_affected": value},
        )
        for value in values
    ]
    expected_counts = [3, -1, 2**63 - 1, *[None] * 6]
    expected_seconds = [3.0, 0.0, 2.0**63, 2.0**63, 1.0, 0.0, 0.0, 0.0, 0.0]
    actual = collect_node_facts(
        spark, results, "failures", "rows_affected", "execution_seconds"
    )
    assert actual == list(zip(expected_counts, expected_counts, expected_seconds))


def test_phase_duration_uses_first_timing_entry(spark):
    timings = {
        1.000001: [
            7,
            make_timing("2026-01-01 00:00:00", "2026-01-01T05:30:01.0000019+05:30"),
        ],
        84_600.0: [make_timing(T0, "2026-01-01T00:00:00-23:30")],
        1_800.0: [make_timing(T0, "2026-01-01T00:00:00-00:30")],
        0.0: [make_timing("2026-01-01T00:00:09Z", T0)],
        None: [make_timing(T0, 5), make_timing(T0, T0)],
    }
    results = [result(timing=timing) for timing in [*timings.values(), "none"]]
    actual = collect_node_facts(spark, results, "execute_seconds", "compile_seconds")
    assert actual == [(seconds, None) for seconds in [*timings, None]]


def test_node_name_and_type_use_fallbacks_and_are_truncated(spark):
    nodes = {
        "a.b": {"name": "n" * 600, "resource_type": "r" * 70},
        "c": {"name": 5},
        "d": [],
        "e": {},
    }
    results = [result(name, "PASS") for name in ("a.b", "c", "d", "x" * 600)]
    parsed_df = parse_test_pairs(
        spark, [(make_manifest_file(nodes=nodes), make_results_file(results=results))]
    )
    assert collect_tuples(
        artifacts.extract_node_facts(parsed_df), "node_name", "resource_type", "status"
    ) == [
        ("c", "unknown", "pass"),
        ("d", "unknown", "pass"),
        ("n" * 512, "r" * 64, "pass"),
        ("x" * 512, "unknown", "pass"),
    ]


def test_invocation_status_and_counts(spark):
    statuses_per_build = [
        [],
        ["skipped"],
        ["no-op", "partial success", "pass"],
        ["warn", "Runtime Error"],
    ]
    pairs = [
        make_pair_with_results(*(result(status, status) for status in statuses))
        for statuses in statuses_per_build
    ]
    facts_df = artifacts.extract_invocation_facts(parse_test_pairs(spark, pairs))
    assert collect_tuples(
        facts_df, "task_run_id", "invocation_status", *schemas.NODE_COUNT_COLUMNS
    ) == [
        (0, "success", 0, 0, 0, 0, 0),
        (1, "success", 1, 0, 0, 0, 1),
        (2, "warning", 3, 2, 1, 0, 0),
        (3, "failed", 2, 0, 1, 1, 0),
    ]


def test_naive_timestamp_is_parsed_as_utc(spark):
    parsed_df = parse_test_pairs(
        spark, [make_pair_with_metadata(generated_at="2026-07-01 12:00:00")]
    )
    assert collect_tuples(parsed_df, "generated_at") == [
        (datetime(2026, 7, 1, 12, tzinfo=UTC),)
    ]


def test_parsed_output_excludes_sensitive_fields(spark):
    parsed_df = parse_test_pairs(
        spark,
        [make_pair_with_results(result(status="error"))],
        parents=True,
        cause=causes.cause_of,
    )
    assert FAKE_SECRET not in str(collect_dicts(parsed_df))


def test_validates_documents_exceeding_spark_parser_limits(spark):
    def add_ignored_field(document, value):
        return document[:-1] + b', "ignored": ' + value + b"}"

    nested_array = b"[" * 100_000 + b"]" * 100_000
    oversized_values = [
        b'"%s"' % (b"x" * 21_000_000),
        b'{"%s": 1}' % (b"k" * 60_000),
        b"9" * 1200,
        nested_array,
    ]
    oversized_values.append(b'{"a":' * 1100 + b'"]"' + b"}" * 1100)
    results = make_results_file(
        results=[result(failures=3, execution_time=2), result("b", failures=1.0)]
    )
    pairs = [(MANIFEST, results)]
    pairs += [
        (add_ignored_field(MANIFEST, value), add_ignored_field(results, nested_array))
        for value in oversized_values
    ]
    facts = collect_dicts(
        parse_test_pairs(spark, pairs, parents=True).drop(
            "task_run_id", "manifest_sha256"
        )
    )
    assert facts == [facts[0]] * len(pairs) and facts[0]["total_nodes"] == 2

    malformed_values = [
        nested_array[1:],
        nested_array[:-1],
        nested_array.replace(b"[]", b"[,]"),
        nested_array.replace(b"[]", b"[}"),
        b"NaN",
    ]
    pairs = [
        (add_ignored_field(MANIFEST, value), RESULTS) for value in malformed_values
    ]
    pairs += [
        (add_ignored_field(MANIFEST, nested_array) + b"]", RESULTS),
        (nested_array, RESULTS),
    ]
    pairs.append(
        (
            MANIFEST,
            add_ignored_field(
                make_results_file(results=[result("n" * 20_000)]), nested_array
            ),
        )
    )
    error_codes = [
        code
        for _, code in collect_tuples(
            parse_test_pairs(spark, pairs), "task_run_id", "validation_error"
        )
    ]
    assert error_codes == [JSON] * 6 + [STRUCTURE, FIELD]


def collect_failure_causes(spark, messages):
    results = [
        result(f"{i:02}", "error", message=message)
        for i, message in enumerate(messages)
    ]
    parsed_df = parse_test_pairs(
        spark, [make_pair_with_results(*results, result("fine"))], cause=causes.cause_of
    )
    return [
        cause
        for _, cause in collect_tuples(
            causes.extract_failure_causes(parsed_df), "unique_id", "cause"
        )
    ]


def test_message_exceeding_spark_parser_limits_is_not_truncated(spark):
    message = "é😀 " * 50 + "x" * 10_500_000 + " PERMISSION_DENIED: " + "y" * 10_500_000
    results = [
        result("long", "error", message=message),
        result("none", "error", message=None),
    ]
    parsed_df = parse_test_pairs(
        spark,
        [make_pair_with_results(*results), (MANIFEST, b"{")],
        cause=lambda message_col: sha2(message_col, 256),
    )
    assert collect_tuples(
        causes.extract_failure_causes(parsed_df), "unique_id", "cause"
    ) == [
        ("long", hashlib.sha256(message.encode()).hexdigest()),
        ("none", None),
    ]
    assert collect_tuples(parsed_df, "task_run_id", "validation_error") == [
        (0, None),
        (1, JSON),
    ]


def test_classifies_causes_by_error_class_then_keywords_outside_identifiers(spark):
    # These messages are synthetic.
    expected = {
        "PERMISSION_DENIED: User does not have SELECT on Table t": "access",
        "[INSUFFICIENT_PERMISSIONS] User does not have USE SCHEMA": "access",
        "java.lang.OutOfMemoryError: Java heap space": "infrastructure",
        "java.net.SocketTimeoutException": "timeout",
        "Job aborted: java.io.FileNotFoundException: /data/part-7": "missing_object",
        "Table or view main.hr.permissions cannot be found": "missing_object",
        "Statement timed out reading main.app.credentials": "timeout",
        "Relation 'syntax' does not exist": "missing_object",
        "[DIVIDE_BY_ZERO] See the syntax guide": "bad_data",
        "ConcurrentAppendException: files were added": "write_conflict",
        "Missing privilege to modify schema timeout_mart": "access",
        "Cannot compile: name permission is not defined": "compilation",
        "Statement ran past its limit of 60 seconds and was stopped": "timeout",
        "Worker 3 was lost while writing permits": "infrastructure",
        "Value in column credential cannot be read as a number": "bad_data",
        "12 rows break the rule": "data_test",
        "x" * 50_000 + " table not found": "missing_object",
        None: "unreported",
    }
    assert collect_failure_causes(spark, expected) == list(expected.values())


def test_unclassified_message_fingerprint_ignores_identifiers_and_numbers(spark):
    # These messages are synthetic.
    messages = [
        "Quota 7 hit on a.b",
        f"Quota 12 hit on '{FAKE_SECRET}'",
        "odd in session_timeout_log",
    ]
    first, second, third = collect_failure_causes(spark, messages)
    assert first == second != third
    assert all(re.fullmatch("other_[0-9a-f]{12}", label) for label in (first, third))


def test_cause_summary_counts_failures_and_distinct_nodes_and_runs(spark):
    failures = [
        (10, "a", "access"),
        (10, "b", "access"),
        (11, "a", "access"),
        (12, "a", "access"),
    ]
    rows = [(1, 1, *failure) for failure in [*failures, (10, "c", "timeout")]]
    schema = "workspace_id long, job_id long, job_run_id long, unique_id string, cause string"
    summary_df = causes.summarize_causes(make_df(spark, schema, rows))
    assert collect_tuples(summary_df) == [
        (1, 1, "access", 4, 2, 3),
        (1, 1, "timeout", 1, 1, 1),
    ]


def test_ancestors_handle_cycles_and_parents_missing_from_manifest(spark):
    parsed_df = parse_test_pairs(
        spark,
        [make_pair_from_graph({"a": ["b", "b", 5], "b": ["a", "source"], "c": "a"})],
        parents=True,
    )
    assert collect_tuples(
        lineage.find_node_ancestors(parsed_df), "unique_id", "ancestor_id", "distance"
    ) == [
        ("a", "b", 1),
        ("a", "source", 2),
        ("b", "a", 1),
        ("b", "source", 1),
    ]


def test_finds_all_ancestors_when_graph_is_split_across_tasks(spark):
    chain_length = lineage.ORIGINS_PER_ROW * 2 + 100
    chain_pair = make_pair_from_graph(
        {f"n{i}": [f"n{i - 1}"] for i in range(1, chain_length + 1)}
    )
    ancestors_df = lineage.find_node_ancestors(
        parse_test_pairs(spark, [chain_pair], parents=True)
    )
    assert collect_tuples(ancestors_df.selectExpr("count(*)", "max(distance)")) == [
        (sum(range(chain_length + 1)), chain_length)
    ]


def test_failed_test_impacts_descendants_of_tested_model(spark):
    parents = {"a": [], "t": ["a"], "b": ["a"], "c": ["b"]}
    statuses = {"t": "fail", "b": "skipped", "c": "success", "undefined": "error"}
    impact_df = lineage.compute_failure_impact(
        parse_test_pairs(spark, [make_pair_from_graph(parents, statuses)], parents=True)
    )
    assert collect_tuples(impact_df, *impact_df.columns[-4:]) == [
        ("t", 2, 1, 2),
        ("undefined", 0, 0, 0),
    ]


def test_critical_path_follows_longest_running_branch(spark):
    diamond = {"b": ["a"], "c": ["a"], "gap": ["b", "c"], "d": ["gap"]}
    seconds = {"a": 1, "b": 5, "c": 2, "d": 1, "loose": 3}
    pairs = [
        make_pair_from_graph(diamond, seconds=seconds),
        make_pair_from_graph({"a": ["a"]}),
        make_pair_from_graph({}),
    ]
    paths_df = lineage.find_critical_path(parse_test_pairs(spark, pairs, parents=True))
    assert collect_tuples(
        paths_df, "task_run_id", "total_seconds", "critical_seconds", "has_cycle"
    ) == [
        (0, 12.0, 7.0, False),
        (1, 0.0, None, True),
        (2, 0.0, 0.0, False),
    ]
