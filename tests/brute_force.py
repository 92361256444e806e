"""Slow, single-process reference for logic SQL cannot express: JSON validation, archives and sweeps."""

import gzip
import hashlib
import io
import json
import math
import re
import tarfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from runledger import schemas
from runledger.functions import tarballs
from runledger.queries.sql import load_reference_sql
from runledger.schemas import (
    ATTEMPT_KEY,
    INVOCATION_KEY,
    JOB_KEY,
    NODE_KEY_COLUMNS,
    STATUS_CLASSES,
)
from tests.builders import MANIFEST_V12, NOW, RESULTS_V6, SETTINGS
from tests.comparing import run_sql, query_relation

STATUS_TO_CLASS = {
    status: name for name, statuses in STATUS_CLASSES.items() for status in statuses
}
COMMANDS = ["build", "run", "seed", "test", "snapshot", "source"]
PARSE_FAILED = object()
DEFAULT_REGISTRY_ROW = dict.fromkeys(schemas.REGISTRY_COLUMNS) | {
    "captured_at": NOW,
    "staging_cleanup_status": "PENDING",
    "staging_cleanup_updated_at": NOW,
    "parser_version": "1.0.0",
}


def key(row: dict, columns: list[str] = ATTEMPT_KEY) -> tuple:
    return tuple(row[name] for name in columns)


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def format_attempt_path(row: dict) -> str:
    return "/".join(f"{name}={row[name]}" for name in ATTEMPT_KEY)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def get_json_value(value, *path: str, kind: type | tuple = object):
    """Return the value at a JSON key path, or None unless its exact type matches ``kind``, if given."""
    for field in path:
        value = value.get(field) if type(value) is dict else None
    allowed_types = kind if isinstance(kind, tuple) else (kind,)
    return value if kind is object or type(value) in allowed_types else None


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    if match := re.fullmatch(pattern, text or "", re.ASCII):
        with suppress(ValueError):
            return datetime.fromisoformat(text if match[2] else text + "Z").astimezone(
                UTC
            )
    return None


class ArtifactPair:
    """Parses and validates a dbt manifest and its run results."""

    def __init__(
        self, manifest: bytes, results: bytes, newer_schemas: bool = False
    ) -> None:
        self.manifest_sha256 = sha256(manifest)
        self.manifest, self.run = self.both = [
            self._load(file) for file in (manifest, results)
        ]
        self.accepted = [{MANIFEST_V12}, {RESULTS_V6}]
        if newer_schemas:
            self.accepted[0].add(MANIFEST_V12.replace("v12", "v13"))
            self.accepted[1].add(RESULTS_V6.replace("v6", "v7"))
        self.header_error = self._first_broken(self._header_rules())
        self.error = self.header_error or self._first_broken(self._body_rules())

    @staticmethod
    def _load(content: bytes):
        with suppress(ValueError):
            return json.loads(content.decode())
        return PARSE_FAILED

    @staticmethod
    def _first_broken(rules: Iterator[tuple]) -> str | None:
        return next((error_code for error_code, passed in rules if not passed), None)

    @staticmethod
    def _text_rule(value, max_length: int) -> tuple:
        return (
            "ARTIFACT_FIELD_INVALID",
            type(value) is str and 0 < len(value) <= max_length,
        )

    def _header_rules(self) -> Iterator[tuple]:
        for document in self.both:
            yield "ARTIFACT_JSON_INVALID", document is not PARSE_FAILED
            yield "ARTIFACT_STRUCTURE_INVALID", type(document) is dict
        headers = [
            get_json_value(document, "metadata", kind=dict) for document in self.both
        ]
        yield "ARTIFACT_METADATA_MISSING", None not in headers
        versions, invocation_ids = (
            [get_json_value(h, f) for h in headers]
            for f in ("dbt_schema_version", "invocation_id")
        )
        yield from (self._text_rule(version, 200) for version in versions)
        yield "UNSUPPORTED_ARTIFACT_SCHEMA", all(
            map(set.__contains__, self.accepted, versions)
        )
        yield from (self._text_rule(value, 128) for value in invocation_ids)
        yield "INVOCATION_ID_MISMATCH", len(set(invocation_ids)) == 1
        bodies = get_json_value(self.manifest, "nodes", kind=dict), get_json_value(
            self.run, "results", kind=list
        )
        yield "ARTIFACT_STRUCTURE_INVALID", None not in bodies

    def _body_rules(self) -> Iterator[tuple]:
        node_ids = [
            get_json_value(result, "unique_id") for result in self.run["results"]
        ]
        for index, result in enumerate(self.run["results"]):
            yield "ARTIFACT_STRUCTURE_INVALID", type(result) is dict
            yield self._text_rule(node_ids[index], 1024)
            yield "DUPLICATE_NODE_RESULT", node_ids.index(node_ids[index]) == index
            yield self._text_rule(get_json_value(result, "status"), 64)
            yield "UNSUPPORTED_NODE_STATUS", result["status"].lower() in STATUS_TO_CLASS
            for phase in ("compile", "execute"):
                yield "ARTIFACT_TIMESTAMP_INVALID", all(self._ends(result, phase))
        generated_at = get_json_value(self.run, "metadata", "generated_at")
        yield self._text_rule(generated_at, 64)
        yield "ARTIFACT_TIMESTAMP_INVALID", parse_timestamp(generated_at)
        yield self._text_rule(get_json_value(self.run, "metadata", "dbt_version"), 64)

    @staticmethod
    def _ends(result: dict, phase: str) -> list:
        timings = [
            e
            for e in get_json_value(result, "timing", kind=list) or []
            if get_json_value(e, "name") == phase
        ]
        raw_timestamps = [
            get_json_value(e, field, kind=str)
            for e in timings[:1]
            for field in ("started_at", "completed_at")
        ]
        return (
            []
            if None in raw_timestamps
            else [parse_timestamp(text) for text in raw_timestamps]
        )

    @staticmethod
    def _seconds(record: dict, field: str) -> float:
        seconds = get_json_value(record, field, kind=(int, float)) or 0
        return float(seconds) if 0 < seconds < math.inf else 0.0

    def parents(self) -> dict[str, set[str]]:
        return {
            name: {
                p
                for p in get_json_value(node, "depends_on", "nodes", kind=list) or []
                if type(p) is str
            }
            for name, node in self.manifest["nodes"].items()
        }

    def nodes(self) -> list[dict]:
        return [self._node(result) for result in self.run["results"]]

    def _node(self, result: dict) -> dict:
        def get_manifest_field(field: str) -> str | None:
            return get_json_value(
                self.manifest, "nodes", result["unique_id"], field, kind=str
            )

        def get_phase_seconds(phase: str) -> float | None:
            timestamps = self._ends(result, phase)
            return (
                (max(timestamps) - timestamps[0]).total_seconds()
                if timestamps
                else None
            )

        def get_int64(*path: str) -> int | None:
            value = get_json_value(result, *path, kind=int)
            return value if value is not None and -(2**63) <= value < 2**63 else None

        return {
            "invocation_id": self.run["metadata"]["invocation_id"],
            "unique_id": result["unique_id"],
            "resource_type": (get_manifest_field("resource_type") or "unknown")[:64],
            "node_name": (get_manifest_field("name") or result["unique_id"])[:512],
            "status": result["status"].lower(),
            "execution_seconds": self._seconds(result, "execution_time"),
            "compile_seconds": get_phase_seconds("compile"),
            "execute_seconds": get_phase_seconds("execute"),
            "failures": get_int64("failures"),
            "rows_affected": get_int64("adapter_response", "rows_affected"),
        }

    def invocation(self) -> dict:
        status_classes = [STATUS_TO_CLASS[node["status"]] for node in self.nodes()]
        command = (get_json_value(self.run, "args", "which", kind=str) or "").lower()
        adapter = (
            get_json_value(self.manifest, "metadata", "adapter_type", kind=str)
            or "unknown"
        )
        return {
            **select_columns(self.run["metadata"], "invocation_id", "dbt_version"),
            "generated_at": parse_timestamp(self.run["metadata"]["generated_at"]),
            "adapter_type": adapter[:64],
            "command": command if command in COMMANDS else "unknown",
            "invocation_status": next(
                (c for c in ("failed", "warning") if c in status_classes), "success"
            ),
            "elapsed_seconds": self._seconds(self.run, "elapsed_time"),
            "total_nodes": len(status_classes),
            **{f"{name}_nodes": status_classes.count(name) for name in STATUS_CLASSES},
            "manifest_sha256": self.manifest_sha256,
            "parser_version": "1.0.0",
        }


def build_archive(files: dict[str, bytes]) -> bytes:
    """Build a tar.gz archive with ``tarfile``, setting the gzip header's OS byte to 255."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as writer:
        for name, content in files.items():
            member = tarfile.TarInfo(name).replace(mode=0o600)
            member.size = len(content)
            writer.addfile(member, io.BytesIO(content))
    compressed = gzip.compress(buffer.getvalue(), 9, mtime=0)
    return compressed[:9] + b"\xff" + compressed[10:]


@cache
def staged_attempts(data_dir: str) -> dict[tuple, dict]:
    """Return usable attempts by key, each with its ``files`` and, if both exist, the parsed ``pair``."""
    content_by_path = {
        row["path"]: row["content"] for row in query_relation(data_dir, "staged_files")
    }
    staging_paths = {
        key(row): row["staging_path"]
        for row in query_relation(data_dir, "staged_attempt_scan")
    }
    attempts = {}
    for row in query_relation(data_dir, "staged_artifact_scan"):
        file_names = (
            []
            if row["error_code"]
            else ["target/manifest.json", "target/run_results.json"]
        )
        content_by_name = {
            name: content_by_path.get(f"{staging_paths[key(row)]}/{name}")
            for name in file_names
        }
        files = {
            name: file for name, file in content_by_name.items() if file is not None
        }
        pair = ArtifactPair(*files.values()) if len(files) == 2 else None
        attempts[key(row)] = row | {"files": files, "pair": pair}
    return attempts


def get_valid_pairs(data_dir: str) -> list[tuple[dict, ArtifactPair]]:
    attempts = staged_attempts(data_dir).values()
    return [
        (select_columns(a, *ATTEMPT_KEY), a["pair"])
        for a in attempts
        if a["pair"] and not a["pair"].error
    ]


def outcome(item: dict, attempt: dict | None) -> dict:
    """Build the registry row for a work item. An item with no staged ``attempt`` is a gap."""
    row = DEFAULT_REGISTRY_ROW | select_columns(
        item, *ATTEMPT_KEY, "task_key", "upstream_result_state"
    )
    if error_code := (
        attempt["error_code"] if attempt else "STAGED_ARTIFACT_NOT_PRODUCED"
    ):
        status = (
            "NOT_PRODUCED" if error_code.endswith("NOT_PRODUCED") else "RETRYABLE_ERROR"
        )
        return row | {"capture_status": status, "capture_error_code": error_code}
    pair = attempt["pair"]
    archive = build_archive(attempt["files"])
    error_code = pair.error if pair else "MISSING_REQUIRED_ARTIFACT"
    folder = f"{SETTINGS.evidence_root}/{'quarantine' if error_code else 'raw'}/{format_attempt_path(row)}"
    row |= {
        "capture_status": "QUARANTINED" if error_code else "COMPLETE",
        "capture_error_code": error_code,
        "archive_path": f"{folder}/sha256={sha256(archive)}/dbt-output.tar.gz",
        "archive_sha256": sha256(archive),
        "archive_bytes": len(archive),
    }
    if pair:
        row |= {
            "file_count": 2,
            "total_uncompressed_bytes": sum(map(len, attempt["files"].values())),
        }
    if not error_code:
        versions = [
            document["metadata"]["dbt_schema_version"] for document in pair.both
        ]
        row |= select_columns(
            pair.invocation(), "invocation_id", "dbt_version", "adapter_type"
        )
        row["manifest_schema_version"], row["run_results_schema_version"] = versions
    return row


def compute_capture_outcomes(data_dir: str) -> list[dict]:
    jobs = {job["job_id"]: job for job in query_relation(data_dir, "monitored_jobs")}
    return [
        outcome(jobs[folder["job_id"]] | folder, staged_attempts(data_dir)[key(folder)])
        for folder in query_relation(data_dir, "correlate_staging")
        if folder["verdict"] == "CORRELATED"
    ]


def find_hash_collisions(data_dir: str) -> list[dict]:
    pending_keys = {key(row) for row in query_relation(data_dir, "pending_attempts")}
    stored_hashes = {
        (key(row), row["archive_sha256"])
        for row in query_relation(data_dir, "capture_registry")
    }
    collisions = []
    for attempt_key, stored_hash in stored_hashes:
        files = (
            staged_attempts(data_dir)[attempt_key]["files"]
            if attempt_key in pending_keys
            else None
        )
        if (
            stored_hash
            and files
            and stored_hash != (new_hash := sha256(build_archive(files)))
        ):
            details = {
                "stored_sha256": stored_hash,
                "new_sha256": new_hash,
                "error_code": "ARCHIVE_HASH_COLLISION",
            }
            collisions.append(dict(zip(ATTEMPT_KEY, attempt_key)) | details)
    return collisions


def may_replace(stored: dict, incoming: dict) -> bool:
    is_retryable = stored["capture_status"] in ("RETRYABLE_ERROR", "UPLOAD_FAILED")
    return is_retryable or (
        stored["archive_sha256"] is None and incoming["archive_sha256"] is not None
    )


def merge(
    stored: list[dict],
    source: list[dict],
    key_columns: list[str],
    update_condition=None,
) -> list[tuple]:
    """Upsert ``source`` into ``stored`` and return each resulting row with its merge action."""
    source_by_key = {key(row, key_columns): row for row in source}
    result = []
    for row in stored:
        source_row = source_by_key.get(key(row, key_columns))
        result.append(
            (source_row, "REPLACED")
            if source_row
            and (not update_condition or update_condition(row, source_row))
            else (row, "KEPT")
        )
    unmatched_keys = source_by_key.keys() - {key(row, key_columns) for row in stored}
    return result + [(source_by_key[new_key], "INSERTED") for new_key in unmatched_keys]


def get_merged_rows(
    stored: list[dict],
    source: list[dict],
    key_columns: list[str],
    update_condition=None,
) -> list[dict]:
    return [row for row, _ in merge(stored, source, key_columns, update_condition)]


def files_in(archive: bytes) -> tuple[str | None, list[bytes]]:
    """Return an invalid archive's error code, or a valid one's two files as read by ``tarfile``."""
    if error_code := tarballs.extract_archive(archive, asdict(SETTINGS.limits)).get(
        "error_code"
    ):
        return error_code, []
    with tarfile.open(fileobj=io.BytesIO(archive)) as tar:
        content_by_name = {
            m.name.split("/")[-1]: tar.extractfile(m).read() for m in tar if m.isfile()
        }
    return None, [content_by_name["manifest.json"], content_by_name["run_results.json"]]


def iter_archived_builds(data_dir: str) -> Iterator[tuple[dict, ArtifactPair]]:
    """Yield the path, key and artifact pair of each valid raw archive whose hash matches its path."""
    key_pattern = "/".join(f"{name}=([0-9]+)" for name in ATTEMPT_KEY)
    for row in query_relation(data_dir, "evidence_archives"):
        path_suffix = f"sha256={sha256(row['content'])}/dbt-output.tar.gz"
        if match := re.fullmatch(
            f"{SETTINGS.evidence_root}/raw/{key_pattern}/{path_suffix}", row["path"]
        ):
            key_values = dict(zip(ATTEMPT_KEY, map(int, match.groups())))
            in_range = (
                0 < n < 2**63 if name.endswith("_id") else n < 2**31
                for name, n in key_values.items()
            )
            error_code, files = files_in(row["content"])
            if (
                all(in_range)
                and not error_code
                and not (pair := ArtifactPair(*files)).error
            ):
                yield {"path": row["path"]} | key_values, pair


def find_overdue_items(data_dir: str) -> list[dict]:
    """Find unregistered staging directories that are skipped only because their run is too old."""
    sql_without_lookback = load_reference_sql("correlate_staging").replace(
        "WHERE is_listed", ""
    )
    current_verdicts = {
        r["staging_path"]: r["verdict"]
        for r in query_relation(data_dir, "correlate_staging")
    }
    jobs = {job["job_id"]: job for job in query_relation(data_dir, "monitored_jobs")}
    registered_keys = {key(row) for row in query_relation(data_dir, "capture_registry")}
    return [
        jobs[row["job_id"]] | row | {"work_kind": "UNSEEN"}
        for row in run_sql(data_dir, sql_without_lookback)
        if (current_verdicts[row["staging_path"]], row["verdict"])
        == ("UNLISTED", "CORRELATED")
        and key(row) not in registered_keys
    ]


class ReferenceSweep:
    """The expected tables and per-job events after capturing the given items and running cleanup."""

    def __init__(self, data_dir: str, items: list[dict], clean: bool = True) -> None:
        self.data_dir = data_dir
        self.events = defaultdict(list)
        self.removed = set()
        self.archives = {
            row["path"]: row["content"] for row in self._rows("evidence_archives")
        }
        self._capture(items)
        if clean:
            self._clean()

    def restore(self) -> list[dict]:
        """Backfill missing node facts from archives and return them, not deduplicated across archives."""
        existing_keys = {key(row, NODE_KEY_COLUMNS) for row in self.nodes}
        builds = sorted(
            iter_archived_builds(self.data_dir), key=lambda build: build[0]["path"]
        )
        facts = (build | node for build, pair in builds for node in pair.nodes())
        missing = [
            row for row in facts if key(row, NODE_KEY_COLUMNS) not in existing_keys
        ]
        deduplicated = {
            key(row, NODE_KEY_COLUMNS): row | {"ingested_at": NOW}
            for row in reversed(missing)
        }
        self.nodes += deduplicated.values()
        return missing

    def reprocess(self) -> list[dict]:
        """Release quarantined archives that are valid under the newer schemas, and return all outcomes."""
        outcomes = []
        summary_columns = ["invocation_id", "invocation_status", "total_nodes"]
        for row in self.registry:
            if row["capture_status"] != "QUARANTINED" or row["archive_path"] is None:
                continue
            archive = self.archives.get(row["archive_path"])
            summary = dict.fromkeys(summary_columns)
            path_suffix = f"sha256={row['archive_sha256']}/dbt-output.tar.gz"
            raw_path = (
                f"{SETTINGS.evidence_root}/raw/{format_attempt_path(row)}/{path_suffix}"
            )
            error_code, files = files_in(archive or b"")
            if archive is None:
                error_code = "ARCHIVE_REMOTE_READ_ERROR"
            elif sha256(archive) != row["archive_sha256"]:
                error_code = "ARCHIVE_HASH_COLLISION"
            error_code = (
                error_code or (pair := ArtifactPair(*files, newer_schemas=True)).error
            )
            if (
                not error_code
                and self.archives.setdefault(raw_path, archive) != archive
            ):
                error_code = "ARCHIVE_HASH_COLLISION"
            if not error_code:
                self._merge_facts([(row, pair)])
                summary = select_columns(pair.invocation(), *summary_columns)
                row |= {"capture_status": "COMPLETE", "capture_error_code": None}
                row |= {
                    "archive_path": raw_path,
                    "invocation_id": summary["invocation_id"],
                }
            state = select_columns(row, *ATTEMPT_KEY, "capture_status", "archive_path")
            outcomes.append(state | summary | {"error_code": error_code})
        return outcomes

    def snapshot(self, output_dir: Path, refresh_lengths: bool = False) -> str:
        """Write this state as a new snapshot, optionally setting staged file lengths to their final size."""
        staged_files = [
            row
            | (
                {"length": len(row["content"])}
                if refresh_lengths and row["content"] is not None
                else {}
            )
            for row in self._rows("staged_files")
            if "/".join(row["path"].split("/")[:11]) not in self.removed
        ]
        updated_tables = dict(
            zip(schemas.RECORD_TABLES, (self.registry, self.invocations, self.nodes))
        )
        updated_tables["evidence_archives"] = [
            {"path": p, "content": c} for p, c in self.archives.items()
        ]
        updated_tables["staged_files"] = staged_files
        output_dir.mkdir()
        for name in schemas.TABLE_SCHEMAS:
            source_path, target_path = (
                Path(root, f"{name}.parquet") for root in (self.data_dir, output_dir)
            )
            if name in updated_tables:
                schema = pa.schema(
                    f.with_nullable(True) for f in pq.ParquetDataset(source_path).schema
                )
                pq.write_table(
                    pa.Table.from_pylist(updated_tables[name], schema), target_path
                )
            else:
                target_path.symlink_to(source_path)
        return str(output_dir)

    def _rows(self, name: str) -> list[dict]:
        return query_relation(self.data_dir, name)

    def sound_jobs(self) -> set[tuple]:
        monitored, blocked = (
            self._rows(name) for name in ("monitored_jobs", "sweep_preflight")
        )
        return {key(job, JOB_KEY) for job in monitored} - {
            key(job, JOB_KEY) for job in blocked
        }

    def _capture(self, items: list[dict]) -> None:
        hash_by_path = {
            path: sha256(content) for path, content in self.archives.items()
        }
        collision_keys = {key(row) for row in find_hash_collisions(self.data_dir)}
        collision_fields = {
            "capture_status": "UPLOAD_FAILED",
            "capture_error_code": "ARCHIVE_HASH_COLLISION",
        }
        rows, builds = [], []
        for item in items:
            is_gap = item["work_kind"] == "GAP"
            attempt = None if is_gap else staged_attempts(self.data_dir)[key(item)]
            row = outcome(item, attempt)
            has_path_conflict = hash_by_path.get(row["archive_path"]) not in (
                None,
                row["archive_sha256"],
            )
            if key(item) in collision_keys or has_path_conflict:
                row = outcome(item, None) | collision_fields
            self.events[item["job_id"]].append(row["capture_error_code"] or "captured")
            if key(item) not in collision_keys:
                rows.append(row)
            if row["archive_path"]:
                self.archives[row["archive_path"]] = build_archive(attempt["files"])
            if row["capture_status"] == "COMPLETE":
                builds.append((item, attempt["pair"]))
        self.invocations, self.nodes = self._rows("invocations"), self._rows(
            "node_results"
        )
        self._merge_facts(builds)
        self.registry = get_merged_rows(
            self._rows("capture_registry"), rows, ATTEMPT_KEY, may_replace
        )

    def _merge_facts(self, builds: list[tuple[dict, ArtifactPair]]) -> None:
        keyed_pairs = [
            (select_columns(row, *ATTEMPT_KEY) | {"ingested_at": NOW}, pair)
            for row, pair in builds
        ]
        invocations = [base_row | pair.invocation() for base_row, pair in keyed_pairs]
        nodes = [
            base_row | node for base_row, pair in keyed_pairs for node in pair.nodes()
        ]
        self.invocations = get_merged_rows(
            self.invocations, invocations, INVOCATION_KEY
        )
        self.nodes = get_merged_rows(self.nodes, nodes, NODE_KEY_COLUMNS)

    def _clean(self) -> None:
        cleanup_errors = {
            row["staging_path"]: row["fault"] for row in self._rows("cleanup_faults")
        }
        node_counts = Counter(key(row, INVOCATION_KEY) for row in self.nodes)
        expected_counts = defaultdict(list)
        for row in self.invocations:
            expected_counts[key(row, INVOCATION_KEY)].append(row["total_nodes"])
        unblocked_jobs = self.sound_jobs()
        for row in self.registry:
            has_hash = row["archive_sha256"] is not None
            invocation_key = key(row, INVOCATION_KEY)
            is_terminal = {
                "NOT_PRODUCED": True,
                "QUARANTINED": has_hash,
                "COMPLETE": has_hash
                and expected_counts[invocation_key] == [node_counts[invocation_key]],
            }.get(row["capture_status"])
            needs_cleanup = is_terminal and row["staging_cleanup_status"] == "PENDING"
            if needs_cleanup and key(row, JOB_KEY) in unblocked_jobs:
                error_code = cleanup_errors.get(
                    f"{SETTINGS.staging_root}/{format_attempt_path(row)}"
                )
                row |= {
                    "staging_cleanup_error_code": error_code,
                    "staging_cleanup_updated_at": NOW,
                }
                if not error_code:
                    row |= {
                        "staging_cleanup_status": "DELETED",
                        "staging_deleted_at": NOW,
                    }
                    self.removed.add(
                        f"{SETTINGS.staging_root}/{format_attempt_path(row)}"
                    )
                self.events[row["job_id"]].append(error_code or "cleaned")


@cache
def sweep(data_dir: str, budgeted: bool) -> ReferenceSweep:
    queue = query_relation(data_dir, "sweep_queue")
    within_budget = [
        item
        for item in queue
        if item["queue_position"] <= item["max_task_runs_per_sweep"]
    ]
    return ReferenceSweep(data_dir, within_budget if budgeted else queue)
