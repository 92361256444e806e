"""Pack and extract tar archives in memory, one at a time. Spark has no built-in for this."""

import gzip
import io
import lzma
import posixpath
import re
import tarfile
import zlib
from collections.abc import Mapping

UNSAFE_NAME_PATTERN = re.compile(r"\A(/|\Z)|(\A|/)\.\.(/|\Z)|[\\\x00-\x1f]")
ARTIFACT_FILES = {"manifest.json": "manifest", "run_results.json": "results"}
CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
)
MALFORMED_HEADER_ERRORS = (
    ValueError,
    IndexError,
    OverflowError,
    RecursionError,
    MemoryError,
)


def pack(files: Mapping[str, bytes | None]) -> bytes:
    """Create a byte-for-byte deterministic tar.gz archive, skipping files with None content."""
    tar = bytearray()
    for name, content in files.items():
        if content is not None:
            header = tarfile.TarInfo(name)
            header.size, header.mode = len(content), 0o600
            tar += header.tobuf(tarfile.PAX_FORMAT) + content
            tar += bytes(-len(tar) % tarfile.BLOCKSIZE)
    tar += bytes(2 * tarfile.BLOCKSIZE)
    tar += bytes(-len(tar) % tarfile.RECORDSIZE)
    buffer = io.BytesIO()
    with gzip.GzipFile(
        fileobj=buffer, mode="wb", compresslevel=9, mtime=0
    ) as compressor:
        compressor.write(tar)
    return buffer.getvalue()


def extract_archive(content: bytes, limits: Mapping[str, int]) -> dict:
    """Return an archive's two build artifacts and totals, or only the first validation error code."""
    if not 0 < len(content or b"") <= limits["archive_bytes"]:
        return {"error_code": "ARCHIVE_SIZE_INVALID"}
    try:
        with tarfile.open(fileobj=io.BytesIO(content)) as archive:
            return _read_members(archive, limits)
    except CORRUPT_ARCHIVE_ERRORS + MALFORMED_HEADER_ERRORS:
        return {"error_code": "ARCHIVE_FORMAT_INVALID"}


def _read_members(archive: tarfile.TarFile, limits: Mapping[str, int]) -> dict:
    """Read the artifacts, validating each header first so oversized data is never decompressed."""
    artifacts, file_count, total_bytes = {}, 0, 0
    for member_count, member in enumerate(archive, 1):
        is_file = member.isfile()
        size = member.size if is_file else 0
        artifact_key = (
            ARTIFACT_FILES.get(posixpath.basename(member.name)) if is_file else None
        )
        file_count = file_count + is_file
        total_bytes = total_bytes + size
        violations = {
            "ARCHIVE_MEMBER_COUNT_EXCEEDED": member_count > limits["archive_members"],
            "ARCHIVE_PATH_INVALID": UNSAFE_NAME_PATTERN.search(member.name),
            "ARCHIVE_FILE_COUNT_EXCEEDED": file_count > limits["archive_files"],
            "ARCHIVE_MEMBER_SIZE_EXCEEDED": not 0 <= size <= limits["member_bytes"],
            "ARCHIVE_EXPANDED_SIZE_EXCEEDED": total_bytes > limits["expanded_bytes"],
            "DUPLICATE_REQUIRED_ARTIFACT": artifact_key in artifacts,
        }
        if error_code := next(filter(violations.get, violations), None):
            return {"error_code": error_code}
        if artifact_key:
            artifacts[artifact_key] = archive.extractfile(member).read()
    if not _has_valid_trailer(archive):
        return {"error_code": "ARCHIVE_FORMAT_INVALID"}
    if len(artifacts) < len(ARTIFACT_FILES):
        return {"error_code": "MISSING_REQUIRED_ARTIFACT"}
    return {
        "file_count": file_count,
        "total_uncompressed_bytes": total_bytes,
        **artifacts,
    }


def _has_valid_trailer(archive: tarfile.TarFile) -> bool:
    """Check that the end-of-archive block is complete and read the stream to EOF.

    ``tarfile`` stops silently at a truncated header and never reads the compression trailer.
    """
    has_full_end_block = archive.fileobj.tell() - archive.offset == tarfile.BLOCKSIZE
    while archive.fileobj.read(1 << 20):
        pass
    return has_full_end_block
