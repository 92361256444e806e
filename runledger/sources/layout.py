"""Partitioning and bucketing configuration for stored tables."""

import json
import math
from contextlib import closing
from dataclasses import asdict, dataclass

from runledger.errors import LedgerError
from runledger.session import resolve_hadoop_path
from runledger.settings import MIB
from runledger.sources.tables import BucketSpec, Namespace, PartitionSpec

_TARGET_FILE_BYTES = 32 * MIB


@dataclass(frozen=True)
class Layout:
    """Record tables have one partition per ``period_days``, each split into ``buckets`` buckets.

    The bucket count is also the parallelism of shuffle-free joins and counts. Archives are
    partitioned by the first ``digest_chars`` characters of their digest.
    """

    buckets: int = 8
    period_days: int = 28
    digest_chars: int = 2

    def __post_init__(self) -> None:
        if min(self.buckets, self.period_days, self.digest_chars) < 1:
            raise LedgerError(
                "RUNTIME_PARAMETER_INVALID", "a layout's numbers must be positive"
            )

    @classmethod
    def for_size(cls, yearly_bytes: int) -> "Layout":
        """Choose a layout with reasonable file sizes, given the Parquet size of a year's records."""
        buckets = max(math.isqrt(yearly_bytes // MIB), 4)
        periods = min(max(yearly_bytes // (buckets * _TARGET_FILE_BYTES), 4), 365)
        return cls(buckets, 365 // periods, min(math.ceil(math.log(buckets, 16)), 3))

    def settled_in(self, namespace: Namespace) -> "Layout":
        """Return the namespace's saved layout, or save and return this one if it has none."""
        hadoop_fs, path = resolve_hadoop_path(
            namespace.spark, f"{namespace.folder}/layout.json"
        )
        if hadoop_fs.exists(path):
            with closing(hadoop_fs.open(path)) as file:
                return Layout(**json.loads(file.readAllBytes()))
        with closing(hadoop_fs.create(path, False)) as file:
            file.write(json.dumps(asdict(self)).encode())
        return self

    def by_period(self, timestamp_col: str) -> PartitionSpec:
        """Partition by the UTC start date of the period that contains ``timestamp_col``."""
        period_expr = (
            f"floor(unix_seconds({timestamp_col}) / {86_400 * self.period_days})"
        )
        start_date_expr = (
            f"date_from_unix_date(int({period_expr} * {self.period_days}))"
        )
        return PartitionSpec("stored_period", f"string({start_date_expr})")

    def by_digest(self, path_col: str) -> PartitionSpec:
        """Partition by the digest prefix of the archive path in ``path_col``."""
        prefix_expr = (
            f"regexp_extract({path_col}, '/sha256=({'[0-9a-f]' * self.digest_chars})')"
        )
        return PartitionSpec("digest_prefix", f"nvl(nullif({prefix_expr}, ''), 'none')")

    def buckets_by(self, columns: list[str]) -> BucketSpec:
        """Bucket by the given columns, using this layout's bucket count."""
        return BucketSpec(self.buckets, columns)
