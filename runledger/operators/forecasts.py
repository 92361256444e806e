"""Models trained on run history to predict build duration and run failure.

Both are fitted with aggregations, saved to shared storage and loaded from there for scoring.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

from runledger.functions.times import DAY_MILLIS
from runledger.schemas import INVOCATION_KEY, JOB_KEY
from runledger.session import materialize

# The duration model adds one effect per level, each fitted to the residuals of the previous levels.
DURATION_LEVELS = {
    "command": ["command"],
    "job": JOB_KEY,
    "job_command": [*JOB_KEY, "command"],
}
DURATION_FEATURES = ["command", "total_nodes", "generated_at", "elapsed_seconds"]
EFFECT_PRIOR_BUILDS = 1.0

FAILURE_FEATURES = ["job_log_odds", "recent_excess", "is_periodic", "is_one_time"]
FAILURE_PRIOR_RATE = 0.1
FAILURE_PRIOR_RUNS = 20.0
RECENT_DAYS = 14


def prepare_build_examples(invocations: DataFrame) -> DataFrame:
    """Return the duration features of invocations that are stored exactly once."""
    grouped_df = invocations.groupBy(*INVOCATION_KEY).agg(
        count("*").alias("copies"),
        *(F.max(name).alias(name) for name in DURATION_FEATURES),
    )
    return grouped_df.filter("copies = 1").drop("copies")


def fit_build_duration(examples: DataFrame, model_path: str) -> None:
    """Fit and save a linear model of log duration on log node count, with shrunken group effects.

    The examples are scanned once and aggregated by job, command and node count. Coefficients are
    rounded before saving so that floating-point summation order cannot change a prediction.
    """
    spark = examples.sparkSession
    group_stats_df = examples.groupBy(
        *JOB_KEY, "command", _log_node_count().alias("x")
    ).agg(count("*").alias("n"), avg(log1p("elapsed_seconds")).alias("y"))
    group_stats_df = materialize(group_stats_df, "duration-cells")
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    moments_df = group_stats_df.selectExpr(
        *(f"sum(n * {terms[name]}) / sum(n) AS {name}" for name in terms)
    )
    coefficients_df = moments_df.selectExpr(
        "if(xx - x * x > 1e-9, round((xy - x * y) / (xx - x * x), 6), 0) AS slope",
        "coalesce(round(y - slope * x, 6), 0) AS intercept",
    )
    coefficients_df.write.parquet(f"{model_path}/line")

    slope, intercept = spark.read.parquet(f"{model_path}/line").first()
    residuals_df = group_stats_df.withColumn(
        "y", col("y") - (intercept + slope * col("x"))
    )
    effect = expr(f"round(sum(n * y) / (sum(n) + {EFFECT_PRIOR_BUILDS}), 6) AS effect")
    for level, keys in DURATION_LEVELS.items():
        residuals_df.groupBy(*keys).agg(effect).write.parquet(f"{model_path}/{level}")
        fitted_df = residuals_df.join(spark.read.parquet(f"{model_path}/{level}"), keys)
        residuals_df = fitted_df.withColumn("y", col("y") - col("effect")).drop(
            "effect"
        )


def predict_build_duration(builds: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` from a saved model; an unseen job or command adds no effect."""
    spark = builds.sparkSession
    slope, intercept = spark.read.parquet(f"{model_path}/line").first()
    scored_df = builds
    log_seconds = intercept + slope * _log_node_count()
    for level, keys in DURATION_LEVELS.items():
        effects_df = spark.read.parquet(f"{model_path}/{level}")
        scored_df = scored_df.join(
            effects_df.withColumnRenamed("effect", f"{level}_effect"), keys, "left"
        )
        log_seconds += zeroifnull(f"{level}_effect")
    clamped = least(greatest(log_seconds, lit(0.0)), lit(700.0))
    return scored_df.select(
        *builds.columns, F.round(expm1(clamped), 3).alias("predicted_seconds")
    )


def _log_node_count() -> Column:
    return log1p(greatest("total_nodes", lit(0)))


def prepare_run_examples(runs: DataFrame) -> DataFrame:
    """Return each finished run with its ``failed`` label and the features known at its start.

    A job's failure rates use only runs from earlier days. Runs are pre-aggregated by day, so the
    window holds one row per day regardless of how many runs the job has.
    """
    examples = (
        runs.filter("start_time IS NOT NULL AND state.result_state IS NOT NULL")
        .selectExpr(
            "run_id",
            "job_id",
            "start_time",
            f"floor(start_time / {DAY_MILLIS}) AS day",
            "state.result_state <> 'SUCCESS' AS failed",
            "double(trigger <=> 'PERIODIC') AS is_periodic",
            "double(trigger <=> 'ONE_TIME') AS is_one_time",
        )
        .distinct()
    )
    daily_counts_df = examples.groupBy("job_id", "day").agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )

    def smoothed_failure_rate(start_offset: int, prior: Column | float) -> Column:
        history_window = (
            Window.partitionBy("job_id").orderBy("day").rangeBetween(start_offset, -1)
        )
        failures, total = (
            zeroifnull(F.sum(name).over(history_window))
            for name in ("failures", "runs")
        )
        return (failures + FAILURE_PRIOR_RUNS * prior) / (total + FAILURE_PRIOR_RUNS)

    overall_rate = smoothed_failure_rate(Window.unboundedPreceding, FAILURE_PRIOR_RATE)
    job_features_df = daily_counts_df.select(
        "job_id",
        "day",
        log(overall_rate / (1 - overall_rate)).alias("job_log_odds"),
        (smoothed_failure_rate(-RECENT_DAYS, overall_rate) - overall_rate).alias(
            "recent_excess"
        ),
    )
    return examples.join(job_features_df, ["job_id", "day"])


def fit_run_failure(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it.

    One synthetic example with all-zero features is added per class, so that a model can be fitted
    even when the history is empty or has no failures.
    """
    synthetic_df = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), *(lit(0.0) for _ in FAILURE_FEATURES)
    )
    training_df = examples.selectExpr(
        "double(failed) AS label", *FAILURE_FEATURES
    ).union(synthetic_df)
    stages = [
        VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.005, maxIter=25, tol=1e-7),
    ]
    Pipeline(stages=stages).fit(training_df).save(model_path)


def predict_run_failure(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``failure_probability`` from a saved model."""
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    scored_df = PipelineModel.load(model_path).transform(examples)
    return scored_df.select(*examples.columns, probability.alias("failure_probability"))
