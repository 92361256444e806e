"""Build a project: load seeds, build and test models, and generate the manifest and run results."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from runledger.errors import LedgerError
from runledger.functions.paths import MANIFEST_FILE, RESULTS_FILE
from runledger.plans.project import DataTest, Model, Project, Seed
from runledger.schemas import STATUS_CLASSES
from runledger.session import run_concurrently
from runledger.settings import PARSER_VERSION, Settings
from runledger.sources.seeds import read_seed

log = logging.getLogger(__name__)

Node = Seed | Model | DataTest

RESULT_SCHEMA = pa.schema(
    {
        "node_name": pa.string(),
        "resource_type": pa.string(),
        "status": pa.string(),
        "failures": pa.int64(),
        "rows_affected": pa.int64(),
    }
)


@dataclass
class Warehouse:
    """Publishes relations as session temp views, storing tables as Parquet under a folder."""

    spark: SparkSession
    folder: str
    view_prefix: str = ""
    relations: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents and return a DataFrame over the written files.

        Each build writes to a new folder, so a failed build leaves the previous version intact.
        """
        folder = f"{self.folder}/{name}/built-{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
        df.write.parquet(folder)
        return self.view(name, self.spark.read.schema(df.schema).parquet(folder))

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a temp view and return a DataFrame over it."""
        df.createOrReplaceTempView(self.view_prefix + name)
        self.relations[name] = self.spark.table(self.view_prefix + name)
        return self.relations[name]

    def load(self, seed: Seed, seed_folder: str) -> DataFrame:
        """Load ``<seed_folder>/<name>.csv``, a file or a folder of files, into a table."""
        df = read_seed(self.spark, f"{seed_folder}/{seed.name}.csv", seed.schema)
        return self.table(seed.name, df)

    def publish(self, model: Model) -> DataFrame:
        """Build a model from its published inputs."""
        df = model.transform(*self.inputs(model))
        return (
            self.view(model.name, df) if model.is_view else self.table(model.name, df)
        )

    def inputs(self, node: Node) -> list[DataFrame]:
        """Return the published relations that a node reads."""
        return [self.relations[name] for name in node.inputs]

    def test(self, tests: Iterable[DataTest]) -> DataFrame:
        """Return each data test's status and failure count against the published relations."""
        results = (
            test.violations(*self.inputs(test)).agg(
                lit(test.name).alias("test_name"),
                expr("if(count(*) = 0, 'pass', 'fail') AS status"),
                count("*").alias("failures"),
            )
            for test in tests
        )
        return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class NodeRun:
    """The execution result of one node in a build."""

    node: Node
    status: str
    started_at: datetime
    completed_at: datetime
    failures: int | None = None
    rows_affected: int | None = None


@dataclass(frozen=True)
class BuildResult:
    """The outcome of every selected node. A build itself does not raise for a failed node."""

    project: Project
    runs: list[NodeRun]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per node."""
        rows = (
            (
                run.node.name,
                run.node.resource_type,
                run.status,
                run.failures,
                run.rows_affected,
            )
            for run in self.runs
        )
        return spark.createDataFrame(
            pa.table(list(zip(*rows, strict=True)), schema=RESULT_SCHEMA)
        )

    def raise_unless_succeeded(self) -> None:
        """Raise ``LedgerError`` if any node failed."""
        failed_nodes = [
            run.node.name for run in self.runs if run.status in STATUS_CLASSES["failed"]
        ]
        if failed_nodes:
            raise LedgerError("BUILD_FAILED", ",".join(failed_nodes))

    def files(self, settings: Settings) -> dict[str, str]:
        """Return the manifest and run results JSON, keyed by path in the attempt's staging folder."""
        nodes = [run.node for run in self.runs]
        unique_ids = {
            node.name: f"{node.resource_type}.{self.project.name}.{node.name}"
            for node in nodes
        }
        started_at = min(run.started_at for run in self.runs)
        completed_at = max(run.completed_at for run in self.runs)
        metadata = {
            "invocation_id": str(uuid.uuid4()),
            "generated_at": completed_at.isoformat(),
            "dbt_version": PARSER_VERSION,
            "adapter_type": "spark",
        }
        manifest = {
            "metadata": metadata | {"dbt_schema_version": settings.manifest_schemas[0]},
            "nodes": {
                unique_ids[node.name]: _to_manifest_node(node, unique_ids)
                for node in nodes
            },
        }
        results = {
            "metadata": metadata | {"dbt_schema_version": settings.results_schemas[0]},
            "args": {"which": "build"},
            "elapsed_time": (completed_at - started_at).total_seconds(),
            "results": [_to_run_result(run, unique_ids) for run in self.runs],
        }
        return {MANIFEST_FILE: json.dumps(manifest), RESULTS_FILE: json.dumps(results)}


def build(project: Project, warehouse: Warehouse, seed_folder: str) -> BuildResult:
    """Build and test each relation, skipping nodes downstream of a failed or skipped one."""
    runs: list[NodeRun] = []
    passed_relations: set[str] = set()

    def build_relation(relation: Seed | Model) -> dict:
        if isinstance(relation, Seed):
            seed_df = warehouse.load(relation, seed_folder)
            return {"status": "success", "rows_affected": seed_df.count()}
        warehouse.publish(relation)
        return {"status": "success"}

    def run_test(test: DataTest) -> dict:
        return warehouse.test([test]).drop("test_name").first().asDict()

    for relation in project.relations:
        relation_run = _run_node(
            relation, build_relation, passed_relations.issuperset(relation.inputs)
        )
        tests = [test for test in project.tests if test.inputs[0] == relation.name]
        is_built = relation_run.status == "success"
        test_runs = run_concurrently(
            warehouse.spark, *(partial(_run_node, t, run_test, is_built) for t in tests)
        )
        if is_built and all(run.status == "pass" for run in test_runs):
            passed_relations.add(relation.name)
        runs += [relation_run, *test_runs]
    return BuildResult(project, runs)


def publish_models(
    project: Project, warehouse: Warehouse, seeds: Mapping[str, DataFrame]
) -> None:
    """Build every model from already loaded seeds without running data tests."""
    for relation in project.relations:
        if isinstance(relation, Seed):
            warehouse.relations[relation.name] = seeds[relation.name]
        else:
            warehouse.publish(relation)


def _run_node(node: Node, action: Callable[..., dict], is_runnable: bool) -> NodeRun:
    started_at = datetime.now(UTC)
    try:
        outcome = action(node) if is_runnable else {"status": "skipped"}
    except (PySparkException, Py4JJavaError):
        log.exception("%s %s could not be run", node.resource_type, node.name)
        outcome = {"status": "error"}
    return NodeRun(
        node, started_at=started_at, completed_at=datetime.now(UTC), **outcome
    )


def _to_manifest_node(node: Node, unique_ids: Mapping[str, str]) -> dict:
    return {
        "name": node.name,
        "resource_type": node.resource_type,
        "depends_on": {"nodes": [unique_ids[name] for name in node.inputs]},
    }


def _to_run_result(run: NodeRun, unique_ids: Mapping[str, str]) -> dict:
    timing = {
        "started_at": run.started_at.isoformat(),
        "completed_at": run.completed_at.isoformat(),
    }
    return {
        "unique_id": unique_ids[run.node.name],
        "status": run.status,
        "execution_time": (run.completed_at - run.started_at).total_seconds(),
        "timing": [] if run.status == "skipped" else [{"name": "execute", **timing}],
        "failures": run.failures,
        "adapter_response": {"rows_affected": run.rows_affected},
    }
