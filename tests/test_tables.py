"""Tests for atomic writes, merges and the registry's status transition rule."""

import shutil
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from runledger import schemas
from runledger.errors import LedgerError
from runledger.operators import merge
from runledger.operators.merge import upsert_rows, is_forward_transition
from runledger.session import discarding_intermediates, materialize, run_concurrently
from runledger.sources.layout import Layout
from runledger.sources.ledger import Ledger
from runledger.sources.tables import (
    BucketSpec,
    KeyedTable,
    Namespace,
    PartitionSpec,
    Table,
)
from tests.builders import attempt, corrupt_parquet_files, make_df, make_registry_row
from tests.comparing import collect_tuples

SCHEMA = "id int not null, name string not null, note string"


def make_keyed_table(spark, base_dir, partition="string(id DIV 10)"):
    layout_specs = PartitionSpec("part", partition), BucketSpec(2, ["id"])
    return KeyedTable(
        Namespace(spark, str(base_dir)), "items", SCHEMA, ["id"], *layout_specs
    )


def drop_from_catalog(table):
    """Drop the catalog entry to simulate a new application with no persistent metastore."""
    table.spark.sql(f"DROP TABLE {table.name}")


def delete_superseded_folders(table):
    for folder in table.superseded():
        shutil.rmtree(urlparse(folder).path)


@pytest.fixture
def table(spark, tmp_path):
    return make_keyed_table(spark, tmp_path)


def test_merge_updates_all_matching_rows_and_deletes_none(spark, table):
    assert table.read().isEmpty()
    table.replace(make_df(spark, SCHEMA, [(1, "a", "x"), (1, "b", "x"), (2, "c", "x")]))
    before_df = spark.read.parquet(*table.read().inputFiles())
    for rows in ([(1, "new"), (3, "d")], [(1, "new"), (3, "d")], [(4, "e")], []):
        table.merge(make_df(spark, SCHEMA, rows))
    updated = (1, "new", None)
    assert collect_tuples(table.read()) == [
        updated,
        updated,
        (2, "c", "x"),
        (3, "d", None),
        (4, "e", None),
    ]
    assert before_df.count() == 3


@pytest.mark.parametrize(
    "rows, code",
    [
        ([(1, "a"), (1, "a")], "DUPLICATE_SOURCE_KEY"),
        ([(1, None)], "REQUIRED_COLUMN_NULL"),
        ([(None, "a")], "REQUIRED_COLUMN_NULL"),
        ([(1, "a"), (1, "a"), (2, None)], "REQUIRED_COLUMN_NULL"),
    ],
)
def test_merge_rejects_invalid_source(spark, table, rows, code):
    with pytest.raises(LedgerError, match=code):
        table.merge(make_df(spark, SCHEMA, rows))
    assert table.read().isEmpty()


def test_duplicate_source_rows_for_existing_key_are_rejected_without_changes(
    spark, table
):
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(LedgerError, match="DUPLICATE_SOURCE_KEY"):
        table.merge(make_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c")]))
    assert collect_tuples(table.read(), "id", "name") == [(1, "old")]


def test_failed_and_uncommitted_writes_are_not_visible(spark, table, tmp_path):
    table.merge(make_df(spark, SCHEMA, [(1, "a")]))
    failing_df = spark.range(8).selectExpr(
        "int(id)", "string(1 DIV (id - 7)) AS name", "'' AS note"
    )
    for write in (table.append, table.replace):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
    uncommitted_dir = tmp_path / f"items/rewritten-{'9' * 20}/part=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"half a file")
    drop_from_catalog(table)
    make_keyed_table(spark, tmp_path).merge(make_df(spark, SCHEMA, [(2, "b")]))
    assert collect_tuples(table.read(), "id", "name") == [(1, "a"), (2, "b")]


def test_merge_is_atomic_for_readers(spark, table, monkeypatch):
    old_rows = [(1, "old"), (11, "old")]
    new_rows = [(1, "new"), (11, "new"), (21, "new")]
    table.append(make_df(spark, SCHEMA, old_rows))
    snapshots, original_sql = [], spark.sql

    def run_sql_and_snapshot(statement):
        result = original_sql(statement)
        snapshots.append(
            collect_tuples(spark.newSession().table(table.name), "id", "name")
        )
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    table.merge(make_df(spark, SCHEMA, new_rows))
    assert snapshots == [old_rows] * (len(snapshots) - 1) + [new_rows]


def test_merges_match_reference_dict_after_deleting_superseded_folders(spark, tmp_path):
    base_dir = tmp_path / "it's a folder"
    expected = {key: "first" for key in range(0, 40, 3)}
    table = make_keyed_table(spark, base_dir)
    table.append(make_df(spark, SCHEMA, list(expected.items())))
    for step, keys in enumerate(
        [[1], [3, 11], [4], [4, 12], [1, 50], [50], [13, 22], [39, 7]]
    ):
        expected |= dict.fromkeys(keys, f"step {step}")
        table.merge(make_df(spark, SCHEMA, [(key, f"step {step}") for key in keys]))
        if step % 2:
            drop_from_catalog(table)
            table = make_keyed_table(spark, base_dir)
        delete_superseded_folders(table)
        assert collect_tuples(table.read(), "id", "name") == sorted(expected.items())
    assert len(list(base_dir.glob("items/*/part=*"))) == 5


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, partition="name")
    table.append(
        make_df(spark, SCHEMA, [(1, "january"), (2, "february"), (3, "february")])
    )
    original_files = set(table.read().inputFiles())
    table.merge(make_df(spark, SCHEMA, [(2, "march"), (4, "march")]))
    assert collect_tuples(table.stored(), "id", "name", "part") == [
        (1, "january", "january"),
        (2, "march", "february"),
        (3, "february", "february"),
        (4, "march", "march"),
    ]
    (unchanged_file,) = original_files & set(table.read().inputFiles())
    assert "part=january" in unchanged_file

    corrupt_parquet_files(tmp_path / "items/first")
    table.update(
        table.stored(["march"]).selectExpr("id", "'april' AS name", "part"), ["march"]
    )
    assert collect_tuples(table.stored(["march"]), "id", "name") == [(4, "april")]


def test_new_keys_are_written_once_and_read_without_a_join(spark, table, plan_of):
    for key in range(3):
        table.merge(make_df(spark, SCHEMA, [(key, "a")]))
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(table.folder).count()
        == 3
    )
    assert "Join" not in plan_of(table.read())


def test_replace_overwrites_entire_unpartitioned_table(spark, tmp_path):
    def open_table():
        return Table(Namespace(spark, str(tmp_path)), "state", "id long")

    for row_count in (3, 0, 2):
        open_table().replace(spark.range(row_count))
        drop_from_catalog(open_table())
        assert open_table().read().count() == row_count
    delete_superseded_folders(open_table())
    assert (
        collect_tuples(open_table().read()) == [(0,), (1,)]
        and len(list(tmp_path.glob("state/*"))) == 1
    )


@pytest.mark.parametrize("words, passing", [(1, 20_000), (100_000, 1000)])
def test_bloom_filter_is_bounded_and_has_no_false_negatives(
    spark, monkeypatch, words, passing
):
    monkeypatch.setattr(merge, "FILTER_WORDS", words)
    filtered_df = merge.build_key_bloom_filter(spark.range(1000), ["id"])(
        spark.range(20_000)
    )
    assert collect_tuples(
        filtered_df.selectExpr("count_if(id < 1000)", "count(*)")
    ) == [(1000, passing)]


@pytest.mark.parametrize("words", [1, 100])
def test_merge_casts_keys_regardless_of_bloom_filter_size(
    spark, table, monkeypatch, words
):
    monkeypatch.setattr(merge, "FILTER_WORDS", words)
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    table.merge(
        make_df(spark, SCHEMA.replace("id int", "id bigint"), [(2, "c"), (3, "d")])
    )
    assert collect_tuples(table.read(), "id", "name") == [(1, "a"), (2, "c"), (3, "d")]


def test_ledger_keeps_initial_layout_and_rejects_reused_or_invalid_namespace(
    spark, tmp_path
):
    original_ledger = Ledger(spark, str(tmp_path), "kept_layout", Layout(buckets=3))
    assert (
        Ledger(spark, str(tmp_path), layout=Layout(buckets=5)).layout
        == original_ledger.layout
    )
    for name in ("kept_layout", "a; DROP VIEW b"):
        with pytest.raises(LedgerError, match="STORAGE_IDENTIFIER_INVALID"):
            Ledger(spark, str(tmp_path / "other"), name)


def test_layout_scales_with_data_size():
    assert Layout.for_size(0) == Layout(4, 91, 1)
    assert Layout.for_size(100 << 40) == Layout(10_240, 1, 3)


def test_registry_upsert_applies_only_forward_transitions(spark):
    statuses = ["COMPLETE", "QUARANTINED", "NOT_PRODUCED", *schemas.RETRYABLE_STATUSES]
    states = list(product(statuses, [None, "digest"]))
    transitions = list(product(states, states))

    def make_registry_df(index):
        rows = [
            make_registry_row(
                attempt(task), transition[index][0], archive_sha256=transition[index][1]
            )
            for task, transition in enumerate(transitions)
        ]
        return make_df(spark, "capture_registry", rows)

    merged_df = upsert_rows(
        make_registry_df(0),
        make_registry_df(1),
        schemas.ATTEMPT_KEY,
        is_forward_transition(),
    )
    rows = collect_tuples(
        merged_df, "task_run_id", "capture_status", "archive_sha256", "action"
    )
    for (stored, incoming), row in zip(transitions, rows, strict=True):
        is_forward = stored[0] in schemas.RETRYABLE_STATUSES or (
            incoming[1] and not stored[1]
        )
        assert row[1:] == ((*incoming, "REPLACED") if is_forward else (*stored, "KEPT"))


def test_only_intermediates_created_inside_context_are_discarded(spark):
    def get_storage_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_storage_dir(materialize(spark.range(1)))
    with discarding_intermediates(spark):
        (inner_dir,) = run_concurrently(
            spark, lambda: get_storage_dir(materialize(spark.range(1)))
        )
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
