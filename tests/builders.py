"""Test data builders. All names, messages and secrets are fictitious."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger import Settings, schemas
from runledger.functions.paths import KEY_FORMAT

NOW = datetime(2026, 3, 1, tzinfo=UTC)
SETTINGS = Settings(now=NOW)
MANIFEST_V12 = "https://schemas.example.com/manifest/v12.json"
RESULTS_V6 = "https://schemas.example.com/run-results/v6.json"
FAKE_SECRET = "made-up-secret"


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing columns with null.

    ``schema`` is either a DDL string or a table name.
    """
    struct_type = StructType.fromDDL(
        schemas.nullable(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def attempt(
    task_run_id: int, job: int = 1, run: int = 10, repair: int = 0, execution: int = 1
) -> dict:
    return dict(zip(schemas.ATTEMPT_KEY, (1, job, run, repair, task_run_id, execution)))


def folder(key: dict, root: str = SETTINGS.staging_root) -> str:
    return f"{root}/{KEY_FORMAT % tuple(key.values())}"


def make_job(job_id: int = 1, **changes) -> dict:
    return {
        "job_id": job_id,
        "workspace_id": 1,
        "task_key": "build",
        "lookback_days": 59,
        "max_task_runs_per_sweep": 100,
        "duration_warning_seconds": 900,
    } | changes


def task(
    run_id: int | None,
    number: int | None = 0,
    root: str = SETTINGS.staging_root,
    **changes,
):
    return {
        "task_key": "build",
        "run_id": run_id,
        "attempt_number": number,
        "dbt_task": {
            "commands": [f"build --target-path {folder(attempt(0), root)}/target"]
        },
        "state": {"result_state": "SUCCESS"},
    } | changes


def run(*tasks: dict | None, run_id: int = 10, days_ago: float = 1, **changes) -> dict:
    return {
        "run_id": run_id,
        "job_id": 1,
        "start_time": SETTINGS.now_millis - int(days_ago * 86_400_000),
        "tasks": list(tasks),
        "trigger": "PERIODIC",
        "state": {"life_cycle_state": "TERMINATED", "result_state": "SUCCESS"},
    } | changes


def make_entry(
    path: str, content: bytes | None = None, entry_type: str = "file", **changes
) -> dict:
    entry = {"path": path, "entry_type": entry_type, "length": len(content or b"")}
    return entry | {"modified_at": NOW, "content": content} | changes


def result(name: str = "model.shop.a", status: str = "success", **changes) -> dict:
    return {
        "unique_id": name,
        "status": status,
        "execution_time": 1.5,
        "message": FAKE_SECRET,
        "compiled_code": FAKE_SECRET,
        "adapter_response": {"raw_response": FAKE_SECRET},
    } | changes


def make_metadata(version: str, **changes) -> dict:
    return {
        "dbt_schema_version": version,
        "dbt_version": "1.9.0",
        "generated_at": "2026-02-28T10:00:00Z",
        "invocation_id": "first",
        "adapter_type": "spark",
    } | changes


def make_manifest_file(**changes) -> bytes:
    nodes = {
        "model.shop.a": {
            "name": "a",
            "resource_type": "model",
            "compiled_code": FAKE_SECRET,
        }
    }
    return json.dumps(
        {"metadata": make_metadata(MANIFEST_V12), "nodes": nodes} | changes
    ).encode()


def make_results_file(**changes) -> bytes:
    document = {
        "metadata": make_metadata(RESULTS_V6),
        "args": {"which": "build", "vars": FAKE_SECRET},
        "elapsed_time": 2.5,
        "results": [result()],
    }
    return json.dumps(document | changes).encode()


def make_staged_attempt(
    key: dict, manifest: bytes | None = None, results: bytes | None = None
) -> list[dict]:
    """Return listing entries for an attempt's manifest and run results, both valid by default."""
    return [
        make_entry(
            f"{folder(key)}/target/manifest.json", manifest or make_manifest_file()
        ),
        make_entry(
            f"{folder(key)}/target/run_results.json", results or make_results_file()
        ),
    ]


def make_registry_row(key: dict, status: str, **changes) -> dict:
    return {
        **key,
        "task_key": "build",
        "upstream_result_state": "success",
        "capture_status": status,
        "captured_at": datetime(2026, 2, 1, tzinfo=UTC),
        "staging_cleanup_status": "PENDING",
        "staging_cleanup_updated_at": datetime(2026, 2, 1, tzinfo=UTC),
        "parser_version": "1.0.0",
    } | changes


def corrupt_parquet_files(directory: Path) -> None:
    """Corrupt every Parquet file under a directory so that any read fails."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made-up damage")
