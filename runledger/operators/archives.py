"""Pack staged artifact pairs into archives and unpack archives, without a shuffle."""

from collections.abc import Iterator, Mapping
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    length,
    lit,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from runledger.functions import tarballs
from runledger.functions.paths import MANIFEST_FILE, RESULTS_FILE
from runledger.functions.rules import first_match, with_columns_evaluated_once
from runledger.operators.staged import pair_size_bytes
from runledger.session import configure_session, register_pickle_by_value
from runledger.settings import MIB, Limits

UNPACKED_TYPE = pa.struct(
    {
        "error_code": pa.string(),
        "file_count": pa.int32(),
        "total_uncompressed_bytes": pa.int64(),
        "manifest": pa.binary(),
        "results": pa.binary(),
    }
)
BATCH_BYTES = 4 * MIB

register_pickle_by_value(__name__)
register_pickle_by_value(tarballs.__name__)


def pack_archives(pairs: DataFrame, limits: Limits) -> DataFrame:
    """Add a deterministic ``archive``, with its SHA-256 hash and sizes, to each readable pair.

    If an archive exceeds the size limit, it is set to null and the pair gets an ``error_code``.
    """
    configure_session(pairs.sparkSession)

    @arrow_udf("binary")
    def gzip_tar(manifests: pa.Array, results: pa.Array) -> pa.Array:
        archives = (
            (
                tarballs.pack(
                    {MANIFEST_FILE: manifest.as_py(), RESULTS_FILE: result.as_py()}
                )
                if manifest.is_valid or result.is_valid
                else None
            )
            for manifest, result in zip(manifests, results, strict=True)
        )
        return pa.array(archives, pa.binary())

    too_large = length("archive") > limits.archive_bytes
    packed_df = with_columns_evaluated_once(
        pairs, archive=gzip_tar("manifest", "results")
    ).withColumns(
        {
            "archive": when(~too_large, col("archive")),
            "error_code": when(too_large, "ARCHIVE_SIZE_INVALID").otherwise(
                col("error_code")
            ),
        }
    )
    return packed_df.withColumns(
        {
            "file_count": expr("int(manifest IS NOT NULL) + int(results IS NOT NULL)"),
            "total_uncompressed_bytes": pair_size_bytes(),
            "tar_bytes": _tar_size_bytes(),
            "archive_bytes": length("archive").cast("bigint"),
            "archive_sha256": sha2("archive", 256),
        }
    )


def _tar_size_bytes() -> Column:
    """Compute the uncompressed tar size in bytes.

    Each file takes one header block plus its data, padded to 512-byte blocks. Two end-of-archive
    blocks follow, and the total is rounded up to whole 20-block records.
    """
    blocks = "+".join(
        f"nvl(1 + ceil(length({file}) / 512), 0)" for file in ("manifest", "results")
    )
    return expr(f"ceil(({blocks} + 2) / 20) * 10240")


def packed_archive_error(limits: Limits) -> Column:
    """Predict the error ``unpack_archives`` would report for the output of ``pack_archives``.

    Only the file sizes are needed, so the archive is not extracted.
    """
    max_member_bytes = greatest(length("manifest"), length("results"))
    return first_match(
        (max_member_bytes > limits.member_bytes, "ARCHIVE_MEMBER_SIZE_EXCEEDED"),
        (pair_size_bytes() > limits.expanded_bytes, "ARCHIVE_EXPANDED_SIZE_EXCEEDED"),
        ("manifest IS NULL OR results IS NULL", "MISSING_REQUIRED_ARTIFACT"),
    )


def unpack_archives(objects: DataFrame, limits: Limits) -> DataFrame:
    """Replace each object's ``content`` with its two files and totals, or an ``error_code``."""
    configure_session(objects.sparkSession)
    passthrough_df = objects.drop("content")
    schema = passthrough_df.withColumn(
        "unpacked", lit(None).cast(from_arrow_type(UNPACKED_TYPE))
    ).schema
    unpacked_df = objects.mapInArrow(partial(_read_tars, asdict(limits)), schema)
    return unpacked_df.select(*passthrough_df.columns, "unpacked.*")


def _read_tars(
    limits: Mapping[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract archives, flushing the output as soon as it reaches ``BATCH_BYTES``.

    This bounds memory usage, since small archives can expand a thousandfold.
    """
    for batch in batches:
        passthrough, buffer, buffer_bytes = batch.drop_columns("content"), [], 0
        for end, content in enumerate(batch["content"], 1):
            buffer.append(tarballs.extract_archive(content.as_py(), limits))
            buffer_bytes += sum(
                len(buffer[-1].get(file, b""))
                for file in tarballs.ARTIFACT_FILES.values()
            )
            if buffer_bytes >= BATCH_BYTES or end == len(batch):
                rows = passthrough.slice(end - len(buffer), len(buffer))
                yield rows.append_column("unpacked", pa.array(buffer, UNPACKED_TYPE))
                buffer, buffer_bytes = [], 0
