"""Key columns, allowed status values and table schemas."""

JOB_KEY = ["workspace_id", "job_id"]
RUN_KEY = [*JOB_KEY, "job_run_id"]
TASK_KEY = [*RUN_KEY, "task_run_id"]
ATTEMPT_KEY = [*RUN_KEY, "repair_count", "task_run_id", "execution_count"]
INVOCATION_KEY = [*ATTEMPT_KEY, "invocation_id"]
NODE_KEY_COLUMNS = [*INVOCATION_KEY, "unique_id"]

# Node statuses reported by a build, grouped by status class.
STATUS_CLASSES = {
    "success": ["success", "pass", "no-op"],
    "warning": ["warn", "partial success"],
    "failed": ["error", "fail", "runtime error"],
    "skipped": ["skipped"],
}
NODE_COUNT_COLUMNS = ["total_nodes", *(f"{name}_nodes" for name in STATUS_CLASSES)]
RETRYABLE_STATUSES = ["RETRYABLE_ERROR", "UPLOAD_FAILED"]
CLEANUP_STATUSES = ["PENDING", "DELETED"]

TAXI_TRIPS_SCHEMA = """tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp,
    trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int"""

WEATHER_DAILY_SCHEMA = """station_id string, station_name string, observation_date date,
    min_temp_c double, max_temp_c double, precipitation_mm double"""

MONITORED_JOBS_SCHEMA = """job_id bigint, workspace_id bigint, task_key string, lookback_days int,
    max_task_runs_per_sweep int, duration_warning_seconds int"""

JOB_RUNS_SCHEMA = """run_id bigint, job_id bigint, start_time bigint,
    tasks array<struct<
        task_key: string, run_id: bigint, attempt_number: int,
        dbt_task: struct<commands: array<string>>,
        state: struct<result_state: string>,
        status: struct<termination_details: struct<code: string>>>>,
    repair_history array<struct<task_run_ids: array<bigint>>>,
    trigger string, state struct<life_cycle_state: string, result_state: string>"""

STAGED_ENTRIES_SCHEMA = (
    "path string, entry_type string, length bigint, modified_at timestamp"
)
STAGED_FILES_SCHEMA = f"{STAGED_ENTRIES_SCHEMA}, content binary"
EVIDENCE_ARCHIVES_SCHEMA = "path string, modified_at timestamp, content binary"

ATTEMPT_KEY_SCHEMA = """workspace_id bigint not null, job_id bigint not null, job_run_id bigint not null,
    repair_count int not null, task_run_id bigint not null, execution_count int not null"""

CAPTURE_REGISTRY_SCHEMA = f"""{ATTEMPT_KEY_SCHEMA}, task_key string not null, upstream_result_state string not null,
    capture_status string not null, capture_error_code string, captured_at timestamp not null,
    staging_cleanup_status string not null, staging_cleanup_error_code string,
    staging_cleanup_updated_at timestamp not null, staging_deleted_at timestamp,
    archive_path string, archive_sha256 string, archive_bytes bigint, file_count int,
    total_uncompressed_bytes bigint, invocation_id string, dbt_version string, adapter_type string,
    manifest_schema_version string, run_results_schema_version string,
    parser_version string not null"""

INVOCATIONS_SCHEMA = f"""{ATTEMPT_KEY_SCHEMA}, invocation_id string not null, generated_at timestamp not null,
    dbt_version string not null, adapter_type string not null, command string not null,
    invocation_status string not null, elapsed_seconds double not null, total_nodes int not null,
    success_nodes int not null, warning_nodes int not null, failed_nodes int not null,
    skipped_nodes int not null, manifest_sha256 string not null, parser_version string not null,
    ingested_at timestamp not null"""

NODE_RESULTS_SCHEMA = f"""{ATTEMPT_KEY_SCHEMA}, invocation_id string not null, unique_id string not null,
    resource_type string not null, node_name string not null, status string not null,
    execution_seconds double not null, compile_seconds double, execute_seconds double,
    failures bigint, rows_affected bigint, ingested_at timestamp not null"""

SWEEP_SUMMARIES_SCHEMA = """workspace_id bigint, job_id bigint, discovered bigint, discovery_gaps bigint,
    gaps_recorded bigint, terminal_skipped bigint, attempted bigint, captured bigint,
    cleaned bigint, failed bigint, deferred bigint, error_codes string, succeeded boolean,
    swept_at timestamp"""

JOB_FINDINGS_SCHEMA = "workspace_id bigint, job_id bigint, error_code string"

JOB_TIMELINE_SCHEMA = """workspace_id string, job_id string, run_id string, period_start_time timestamp,
    period_end_time timestamp, result_state string, termination_code string, trigger_type string,
    run_type string"""

TASK_TIMELINE_SCHEMA = """workspace_id string, job_id string, job_run_id string, run_id string,
    task_key string, period_start_time timestamp, period_end_time timestamp, result_state string,
    termination_code string, termination_type string"""


def nullable(schema: str) -> str:
    """Strip NOT NULL constraints from a DDL schema, since file formats do not preserve them."""
    return schema.replace(" not null", "")


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [column.split()[0] for column in schema.split(",")]


REVIEW_KEYS_SCHEMA = (
    f"review_id bigint, phase_order int, phase string, {nullable(ATTEMPT_KEY_SCHEMA)}"
)

TABLE_SCHEMAS = {
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "weather_daily": WEATHER_DAILY_SCHEMA,
    "monitored_jobs": MONITORED_JOBS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "staged_files": STAGED_FILES_SCHEMA,
    "evidence_archives": EVIDENCE_ARCHIVES_SCHEMA,
    "capture_registry": CAPTURE_REGISTRY_SCHEMA,
    "invocations": INVOCATIONS_SCHEMA,
    "node_results": NODE_RESULTS_SCHEMA,
    "job_timeline": JOB_TIMELINE_SCHEMA,
    "task_timeline": TASK_TIMELINE_SCHEMA,
    "review_keys": REVIEW_KEYS_SCHEMA,
}
RECORD_TABLES = "capture_registry", "invocations", "node_results"
REGISTRY_COLUMNS = column_names(CAPTURE_REGISTRY_SCHEMA)
