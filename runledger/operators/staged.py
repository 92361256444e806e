"""From a staging listing to attempts and their two build files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    first,
    get,
    lit,
    substr,
    when,
)

from runledger.functions import paths
from runledger.functions.rules import any_null, first_match, with_columns_evaluated_once
from runledger.operators.merge import build_key_bloom_filter
from runledger.schemas import ATTEMPT_KEY, RUN_KEY, TASK_KEY
from runledger.settings import Settings

NOT_PRODUCED = "STAGED_ARTIFACT_NOT_PRODUCED"
READ_ERROR = "STAGING_DIRECTORY_READ_ERROR"
# The folders above the attempts, by their depth below the staging root.
FOLDER_LEVELS = {3: "RUN", 4: "REPAIR", 5: "TASK"}
FOLDER_TYPES = "directory", "unreadable"
FOLDER_IS_NOT_DIRECTORY = "path = staging_path AND entry_type <> 'directory'"


def extract_attempt_entries(listing: DataFrame, settings: Settings) -> DataFrame:
    """The entries at or under an attempt folder, with ``staging_path`` and ``relative_path``."""
    folder = paths.extract_attempt_folder(col("path"), settings.staging_root)
    entries = with_columns_evaluated_once(listing, staging_path=folder).filter(
        "staging_path <> ''"
    )
    return entries.withColumn(
        "relative_path", expr("substr(path, length(staging_path) + 2)")
    )


def filter_entries_by_items(
    listing: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Cut a listing down, at its scan, to the ``staging_path`` folders of materialized items."""
    entries = extract_attempt_entries(listing, settings)
    return build_key_bloom_filter(items, ["staging_path"])(entries).select(
        *listing.columns
    )


def filter_entries_by_runs(
    listing: DataFrame, runs: DataFrame, settings: Settings
) -> DataFrame:
    """Cut a listing down, at its scan, to the attempts of materialized runs and a few others.

    Runs are matched by number, so a folder that pads its numbers with zeros is kept too.
    """
    entries = _with_attempt_key(extract_attempt_entries(listing, settings))
    return build_key_bloom_filter(runs, RUN_KEY)(entries).select(*listing.columns)


def _with_attempt_key(rows: DataFrame) -> DataFrame:
    split = with_columns_evaluated_once(
        rows, segments=paths.parse_path_segments(col("staging_path"))
    )
    return split.withColumns(paths.parse_attempt_key(col("segments")))


def staged_attempts(listing: DataFrame, settings: Settings) -> DataFrame:
    """One row per attempt folder: its key, size and what makes it unusable. Reads no content."""
    folders = _with_attempt_key(
        extract_attempt_entries(listing, settings)
        .groupBy("staging_path")
        .agg(
            count("*").alias("entries"),
            expr(f"bool_or({FOLDER_IS_NOT_DIRECTORY}) AS wrong"),
        )
    )
    unusable = any_null(ATTEMPT_KEY)
    # Folders without a usable key stay apart instead of meeting in one partition of nulls.
    same_key = Window.partitionBy(*ATTEMPT_KEY, when(unusable, col("staging_path")))
    error_code = first_match(
        ("wrong", "STAGING_DIRECTORY_TYPE_INVALID"),
        (unusable, "RUN_IDENTIFIER_INVALID"),
        (count("*").over(same_key) > 1, "DUPLICATE_ATTEMPT_STAGING"),
    )
    return folders.select(
        "staging_path", *ATTEMPT_KEY, "entries", error_code.alias("error_code")
    )


def folder_audit(listing: DataFrame, settings: Settings) -> DataFrame:
    """One row per run, repair and task folder: its direct entries, its bytes and its fault.

    Folders that a listing only implies count too. Each child is folded first and counted then, so
    a folder of any size is spread over all tasks. Reads no content.
    """
    root = f"{settings.staging_root}/"
    names = F.split(substr("path", lit(len(root) + 1)), "/", len(ATTEMPT_KEY) + 1)
    inside = with_columns_evaluated_once(
        listing.filter(col("path").startswith(root)), names=names
    )
    strays = (
        (
            ~get("names", depth).rlike(rf"\A{label}=[0-9]+\z").eqNullSafe(True),
            lit(depth),
        )
        for depth, label in enumerate(ATTEMPT_KEY)
    )
    placed = with_columns_evaluated_once(
        inside, labelled=first_match(*strays).otherwise(len(ATTEMPT_KEY))
    )
    levels = create_map(
        *(lit(part) for level in FOLDER_LEVELS.items() for part in level)
    )
    placed = placed.select("*", explode(levels).alias("depth", "folder_level"))
    folder = concat(lit(root), array_join(F.slice("names", 1, col("depth")), "/"))
    child = (
        folder.alias("folder_path"),
        "folder_level",
        get("names", "depth").alias("child"),
    )
    is_folder_or_child = "size(names) = labelled AND labelled <= depth + 1"
    children = placed.filter("depth <= labelled").groupBy(*child)
    children = children.agg(
        expr("any(size(names) > depth AND labelled = depth) AS is_ignored"),
        expr(
            "sum(if(entry_type = 'file' AND size(names) > depth, length, 0BD)) AS bytes"
        ),
        expr(
            f"any({is_folder_or_child} AND entry_type NOT IN {FOLDER_TYPES}) AS is_wrong"
        ),
        expr("any(size(names) = depth AND entry_type = 'unreadable') AS is_unread"),
    )
    error_code = first_match(
        ("any(is_wrong)", "STAGING_DIRECTORY_TYPE_INVALID"),
        (
            count("child") > settings.limits.folder_entries,
            "STAGING_DIRECTORY_LIMIT_EXCEEDED",
        ),
        ("any(is_unread)", READ_ERROR),
    )
    return children.groupBy("folder_path", "folder_level").agg(
        count("child").alias("entries"),
        count_if("is_ignored").alias("ignored_entries"),
        F.sum("bytes").try_cast("bigint").alias("total_bytes"),
        error_code.alias("error_code"),
    )


def correlate_folders(
    folders: DataFrame, runs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Give each attempt folder a ``verdict``: CORRELATED if it belongs to a known task run."""
    listed = runs.select(*RUN_KEY).distinct().withColumn("listed", lit(True))
    known = tasks.select(*TASK_KEY, "task_key", "start_time", "upstream_result_state")
    verdict = first_match(
        ("listed IS NULL", "UNLISTED"),
        ("error_code IS NOT NULL", col("error_code")),
        ("upstream_result_state IS NULL", "STAGING_TASK_RUN_UNCORRELATED"),
        default="CORRELATED",
    )
    matched = folders.join(listed, RUN_KEY, "left").join(known, TASK_KEY, "left")
    return matched.withColumn("verdict", verdict).selectExpr(
        "staging_path",
        *ATTEMPT_KEY,
        "verdict",
        "if(verdict = 'CORRELATED', upstream_result_state, NULL) AS upstream_result_state",
        "task_key",
        "start_time",
    )


def read_staged_pairs(
    listing: DataFrame, settings: Settings, items: DataFrame | None = None
) -> DataFrame:
    """One row per usable attempt: its ``manifest`` and ``results`` bytes, or an ``error_code``.

    Given work ``items``, the result instead has one row per item's attempt key, with the item's
    columns. The items take part in the single shuffle that brings each pair together, so content is
    never joined or broadcast. Cut the listing down with ``entries_of`` first.
    """
    limit = settings.limits.archive_bytes
    parts = _extract_pair_parts(extract_attempt_entries(listing, settings), limit)
    wanted = "min(folder) = max(folder) AND NOT bool_or(is_no_directory)"
    if items is not None:
        parts = parts.unionByName(items, allowMissingColumns=True)
        wanted = "bool_or(folder IS NULL)"
    singles = parts.drop(*ATTEMPT_KEY, "folder", "is_no_directory").columns
    # Shuffled first, content is sorted once; a partial aggregation would sort it twice to no gain.
    by_attempt = parts.repartition(*ATTEMPT_KEY).groupBy(*ATTEMPT_KEY)
    pairs = by_attempt.agg(
        expr(wanted).alias("wanted"),
        *(first(name, ignorenulls=True).alias(name) for name in singles),
    )
    pair_fault = first_match(
        (pair_size_bytes() > limit, "STAGED_ARTIFACT_SIZE_INVALID"),
        ("manifest IS NULL AND results IS NULL", NOT_PRODUCED),
    )
    error_code = coalesce("target_fault", "manifest_fault", "results_fault", pair_fault)
    return (
        pairs.filter("wanted")
        .withColumn("error_code", error_code)
        .selectExpr(
            *(ATTEMPT_KEY if items is None else items.columns),
            "if(error_code IS NULL, manifest, NULL) AS manifest",
            "if(error_code IS NULL, results, NULL) AS results",
            "error_code",
        )
    )


def _extract_pair_parts(entries: DataFrame, limit: int) -> DataFrame:
    """What each entry says about its attempt's pair. The content of other files ends here."""
    file_fault = first_match(
        ("entry_type <> 'file'", "STAGED_ARTIFACT_TYPE_INVALID"),
        (f"length > {limit}", "STAGED_ARTIFACT_SIZE_INVALID"),
        ("content IS NULL", "STAGED_ARTIFACT_READ_ERROR"),
        ("length(content) <> length", "STAGED_ARTIFACT_CHANGED_DURING_READ"),
    )
    target_fault = first_match(
        ("entry_type <> 'directory'", "STAGED_ARTIFACT_TYPE_INVALID")
    )

    def at(relative_path: str, value: Column) -> Column:
        return when(col("relative_path") == relative_path, value)

    keyed = _with_attempt_key(entries).filter(~any_null(ATTEMPT_KEY))
    return keyed.select(
        *ATTEMPT_KEY,
        col("staging_path").alias("folder"),
        expr(FOLDER_IS_NOT_DIRECTORY).alias("is_no_directory"),
        coalesce(at("", target_fault), at("target", target_fault)).alias(
            "target_fault"
        ),
        at(paths.MANIFEST_FILE, file_fault).alias("manifest_fault"),
        at(paths.RESULTS_FILE, file_fault).alias("results_fault"),
        at(paths.MANIFEST_FILE, col("content")).alias("manifest"),
        at(paths.RESULTS_FILE, col("content")).alias("results"),
    )


def pair_size_bytes() -> Column:
    """The summed size of the files that a pair has."""
    return expr("coalesce(length(manifest), 0L) + coalesce(length(results), 0L)")
