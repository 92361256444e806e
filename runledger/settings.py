"""The clock, storage locations and safety limits shared by all jobs."""

import re
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from runledger.errors import LedgerError

MIB = 1024 * 1024
PARSER_VERSION = "1.0.0"
STORAGE_NAME_PATTERN = "[A-Za-z0-9_-]+"
STORAGE_ROOT_PATTERN = rf"([a-z][a-z0-9]*:(//[A-Za-z0-9_.@:-]*)?)?(/{STORAGE_NAME_PATTERN}(\.{STORAGE_NAME_PATTERN})*)+"

# Upper ends of the settings that a monitored job may have.
MAX_LOOKBACK_DAYS = 59
MAX_SWEEP_BUDGET = 100
MAX_LABEL_LENGTH = 128


@dataclass(frozen=True)
class Limits:
    """Bounds on what one attempt may cost. They also bound the size of one row in a task."""

    archive_bytes: int = 100 * MIB
    member_bytes: int = 50 * MIB
    expanded_bytes: int = 250 * MIB
    archive_files: int = 2_000
    archive_members: int = 4_000
    cleanup_depth: int = 16
    cleanup_entries: int = 10_000
    folder_entries: int = 10_000


@dataclass(frozen=True)
class Settings:
    """What a job needs besides its tables. ``now`` stamps every row that the job writes."""

    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    staging_root: str = "/Volumes/ops/audit/staging"
    evidence_root: str = "/Volumes/ops/audit/evidence"
    manifest_schemas: tuple[str, ...] = (
        "https://schemas.example.com/manifest/v12.json",
    )
    results_schemas: tuple[str, ...] = (
        "https://schemas.example.com/run-results/v6.json",
    )
    timeline_days: int = 365
    limits: Limits = Limits()

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise LedgerError("RUNTIME_PARAMETER_INVALID", "now needs a time zone")
        for root in (self.staging_root, self.evidence_root):
            if not re.fullmatch(STORAGE_ROOT_PATTERN, root):
                raise LedgerError(
                    "STORAGE_IDENTIFIER_INVALID", "roots are plain paths or URIs"
                )

    @property
    def timeline_start(self) -> datetime:
        """The earliest start of a timeline slice that the health views show."""
        return self.now - timedelta(days=self.timeline_days)

    @property
    def now_millis(self) -> int:
        """The clock in the unit of the scheduler's run records."""
        return int(self.now.timestamp() * 1000)
