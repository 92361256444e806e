"""Build staging and archive paths from attempt keys, and parse the keys back out of them."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    least,
    lit,
    nullif,
    regexp_extract,
    str_to_map,
    substring_index,
    when,
)

from runledger.functions.rules import any_null, first_match
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, TASK_KEY

MANIFEST_FILE = "target/manifest.json"
RESULTS_FILE = "target/run_results.json"
ARCHIVE_FILE = "dbt-output.tar.gz"
ZONES = ["raw", "quarantine"]
DIGEST_PATTERN = "[0-9a-f]{64}"
KEY_FORMAT = "/".join(f"{column}=%d" for column in ATTEMPT_KEY)
KEY_PATTERN = KEY_FORMAT.replace("%d", "[0-9]+")


def staging_path(root: str) -> Column:
    """Return the staging folder for the row's attempt."""
    return format_string(f"{root}/{KEY_FORMAT}", *ATTEMPT_KEY)


def extract_attempt_folder(path: Column, root: str) -> Column:
    """Extract the attempt folder that equals or contains a path; empty string if there is none."""
    return regexp_extract(path, rf"\A({re.escape(root)}/{KEY_PATTERN})(/|\z)", 1)


def parse_attempt_key(segments: Column) -> dict[str, Column]:
    """Parse the attempt key from ``parse_path_segments`` output; out-of-range values are null."""

    def parse_field(name: str) -> Column:
        if name in TASK_KEY:
            return nullif(segments[name].try_cast("bigint"), lit(0))
        return segments[name].try_cast("int")

    return {name: parse_field(name) for name in ATTEMPT_KEY}


def parse_path_segments(path: Column) -> Column:
    """Parse the six trailing ``name=number`` segments of an attempt folder into a map."""
    return str_to_map(substring_index(path, "/", -len(ATTEMPT_KEY)), lit("/"), lit("="))


def build_archive_path(root: str, zone: Column, digest: Column) -> Column:
    """Build the archive path for the row's attempt; null if the digest is null."""
    template = f"{root}/%s/{KEY_FORMAT}/sha256=%s/{ARCHIVE_FILE}"
    return when(digest.isNotNull(), format_string(template, zone, *ATTEMPT_KEY, digest))


def parse_archive_path(path: Column, root: str) -> dict[str, Column]:
    """Extract ``zone``, ``key_path`` and ``claimed_sha256``; empty if the path is malformed."""
    zone_pattern = "|".join(ZONES)
    file_pattern = re.escape(ARCHIVE_FILE)
    pattern = rf"\A{re.escape(root)}/({zone_pattern})/({KEY_PATTERN})/sha256=({DIGEST_PATTERN})/{file_pattern}\z"
    fields = ["zone", "key_path", "claimed_sha256"]
    return {
        field: regexp_extract(path, pattern, group)
        for group, field in enumerate(fields, 1)
    }


def parse_owner_ids(path: Column, root: str) -> dict[str, Column]:
    """Extract the owning job's key from an object path; null unless the ids are canonical integers."""
    id_pattern = "(0|-?[1-9][0-9]*)"
    pattern = rf"\A{re.escape(root)}/(?:{'|'.join(ZONES)})/workspace_id={id_pattern}/job_id={id_pattern}/"
    groups = enumerate(JOB_KEY, 1)
    return {
        name: regexp_extract(path, pattern, group).try_cast("bigint")
        for group, name in groups
    }


def validate_attempt_key(zone: Column, digest: Column) -> Column:
    """Return an error code if the attempt key, zone and digest cannot form a path, else null."""
    out_of_range = (least(*TASK_KEY) < 1) | (
        least("repair_count", "execution_count") < 0
    )
    return first_match(
        (zone.isNull() | ~zone.isin(ZONES), "STORAGE_IDENTIFIER_INVALID"),
        (any_null(ATTEMPT_KEY) | out_of_range, "RUN_IDENTIFIER_INVALID"),
        (
            digest.isNull() | ~digest.rlike(rf"\A{DIGEST_PATTERN}\z"),
            "ARCHIVE_HASH_INVALID",
        ),
    )
