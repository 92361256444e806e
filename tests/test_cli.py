"""End-to-end CLI tests: run a build, sweep a real staging directory and query with SQL."""

import shutil

from runledger.cli import main
from tests.builders import NOW, attempt, folder, make_df, make_job, run, task
from tests.comparing import collect_tuples
from tests.test_models import TAXI_HEADER, TRIP_CSV_ROW


def test_build_sweep_and_query_end_to_end(spark, tmp_path):
    staging_root = str(tmp_path / "staging")
    (tmp_path / "taxi_trips.csv").write_text(f"{TAXI_HEADER}\n{TRIP_CSV_ROW}")
    make_df(spark, "monitored_jobs", [make_job()]).write.parquet(
        f"{tmp_path}/monitored_jobs.parquet"
    )
    job_run = run(task(5, root=staging_root))
    make_df(spark, "job_runs", [job_run]).write.parquet(f"{tmp_path}/job_runs.parquet")
    build_command = f"build --seeds {tmp_path} --warehouse {tmp_path}/warehouse --staging-root {staging_root}"
    assert (
        main(f"{build_command} --select trips_model --attempt 1 1 10 0 5 1".split())
        == 0
    )

    common_args = f"--inputs {tmp_path} --ledger {tmp_path}/ledger --staging-root {staging_root}".split()
    common_args += ["--now", NOW.isoformat()]
    query = "SELECT capture_status, total_nodes, staging_cleanup_status FROM run_health"

    def sweep_and_query(output_name):
        assert main(["sweep", *common_args]) == 0
        assert (
            main(["sql", *common_args, "--out", str(tmp_path / output_name), query])
            == 0
        )
        return collect_tuples(spark.read.parquet(str(tmp_path / output_name)))

    assert sweep_and_query("first") == [("COMPLETE", 4, "PENDING")]
    assert (
        collect_tuples(spark.newSession().table("runledger.node_health"), "job_id")
        == [(1,)] * 4
    )
    shutil.rmtree(folder(attempt(5), staging_root))
    assert sweep_and_query("second") == [("COMPLETE", 4, "DELETED")]

    assert main(["export", *common_args, "--to", str(tmp_path / "hold")]) == 0
    inventory_df = spark.read.parquet(str(tmp_path / "hold/inventory.parquet"))
    assert collect_tuples(
        inventory_df, "node_rows", "intact_archives", "unresolved"
    ) == [(4, 1, 0)]

    def run_command(*command):
        output_path = str(tmp_path / command[0])
        assert main([*command, "--out", output_path]) == 0
        return spark.read.parquet(output_path)

    target_ledger_args = f"--ledger {tmp_path}/moved --namespace moved".split()
    assert main(["load", "--inputs", str(tmp_path / "hold"), *target_ledger_args]) == 0
    assert collect_tuples(
        run_command("audit-facts", *target_ledger_args), "expected_nodes", "passed"
    ) == [(4, True)]
    assert (
        collect_tuples(
            run_command("recover", *common_args, *target_ledger_args), "handled_rows"
        )
        == [(0,)] * 4
    )
    staging_audit_df = run_command(
        "audit-staging", "--staging-root", f"file://{staging_root}"
    )
    assert collect_tuples(staging_audit_df, "folder_level", "entries") == [
        ("REPAIR", 1),
        ("RUN", 1),
        ("TASK", 0),
    ]


def test_named_query_prints_its_rows(spark, small_dir, capsys):
    assert main(["query", "trip_stats", "--inputs", small_dir]) == 0
    assert "average_trip_minutes" in capsys.readouterr().out


def test_invalid_selection_prints_error_code_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(f"build --seeds {tmp_path} --warehouse {tmp_path} --select".split()) == 1
    )
    assert capsys.readouterr().err.startswith("SELECTION_INVALID")
