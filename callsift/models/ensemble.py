"""MLlib training for the soft-voting ensemble: a random forest, gradient-boosted trees and logistic regression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.models.model import LEARNERS, vote_column, with_soft_vote
from callsift.schemas import MODEL_FEATURES, SUBSCRIBER_DAY
from callsift.session import run_concurrently
from callsift.sources.scratch import checkpoint

_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 1_000_000
# The features are strongly correlated, so at the default tolerance the solver stops short of the optimum.
_LOGISTIC_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for the base learners. The defaults define the standard ensemble.

    Deep trees grow with the training set and the forest must fit in a single process, so training uses at most
    ``max_fit_rows`` labelled rows. Features, scores and metrics are always computed on the full dataset.
    """

    forest_trees: int = 100
    forest_depth: int = 20
    boost_stages: int = 100
    boost_depth: int = 3
    learning_rate: float = 0.1
    logistic_iterations: int = 1000
    max_fit_rows: int = 200_000
    seed: int = 42


STANDARD_SETTINGS = Settings()
LARGE_SETTINGS = Settings(forest_trees=200, boost_depth=5)


@dataclass(frozen=True)
class TrainingMatrix:
    """Training rows with a feature ``vector``, a ``label`` and a class-balancing ``weight``."""

    rows: DataFrame
    size: int


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="vector")


def _task_count(rows: int) -> int:
    """Return the number of training partitions, independent of cluster size.

    Training makes hundreds of passes, so partitions grow in size as well as in number.
    """
    return math.ceil(
        max(math.sqrt(rows / _MIN_ROWS_PER_TASK), rows / _MAX_ROWS_PER_TASK)
    )


def _sample_label(
    labelled_df: DataFrame, label: int, rows: int, class_count: int, seed: int
) -> DataFrame:
    """Sample ``rows`` rows of one class by key hash, pre-filtering so that few rows reach the final task."""
    hash_fraction = F.pmod(F.xxhash64(*SUBSCRIBER_DAY, F.lit(seed)), F.lit(1 << 52)) / (
        1 << 52
    )
    candidates = labelled_df.filter(
        (F.col("label") == label) & (hash_fraction < (1.2 * rows + 100) / class_count)
    )
    return candidates.orderBy(hash_fraction, *SUBSCRIBER_DAY).limit(rows)


def build_training_matrix(
    labelled_df: DataFrame, settings: Settings = STANDARD_SETTINGS
) -> TrainingMatrix:
    """Prepare labelled caller-days for training, taking a stratified sample if they exceed ``max_fit_rows``.

    The learners sample rows by position, so the data is partitioned and sorted by key and then checkpointed.
    This keeps the model reproducible across reruns and executor failures.
    """
    counts = dict(labelled_df.groupBy("label").count().collect())
    if counts.keys() != {0, 1}:
        class_summary = f"{counts.get(1, 0)} fraud and {counts.get(0, 0)} honest"
        raise ValueError(
            f"training needs rows of both labels, but has {class_summary} rows"
        )
    num_rows = counts[0] + counts[1]
    if num_rows > (max_rows := max(settings.max_fit_rows, 2)):
        num_fraud = min(math.ceil(max_rows * counts[1] / num_rows), max_rows - 1)
        sample_sizes = {0: max_rows - num_fraud, 1: num_fraud}
        non_fraud_df, fraud_df = (
            _sample_label(
                labelled_df, label, sample_sizes[label], counts[label], settings.seed
            )
            for label in (0, 1)
        )
        labelled_df, counts, num_rows = (
            non_fraud_df.union(fraud_df),
            sample_sizes,
            max_rows,
        )
    weight = F.when(F.col("label") == 1, num_rows / (2 * counts[1])).otherwise(
        num_rows / (2 * counts[0])
    )
    sorted_df = labelled_df.repartition(
        _task_count(num_rows), *SUBSCRIBER_DAY
    ).sortWithinPartitions(*SUBSCRIBER_DAY)
    rows = (
        _build_assembler()
        .transform(sorted_df)
        .select("vector", "label", weight.alias("weight"))
    )
    return TrainingMatrix(checkpoint(rows), num_rows)


def _build_estimator(learner: str, settings: Settings, num_rows: int) -> Estimator:
    if learner == "forest":
        return RandomForestClassifier(
            numTrees=settings.forest_trees,
            maxDepth=settings.forest_depth,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            cacheNodeIds=True,
            seed=settings.seed,
        )
    if learner == "boosted":
        return GBTClassifier(
            maxIter=settings.boost_stages,
            maxDepth=settings.boost_depth,
            stepSize=settings.learning_rate,
            seed=settings.seed,
        )
    if learner == "logistic":
        # MLlib averages the loss, so 1 / num_rows is equivalent to an L2 penalty of 0.5 * ||w||^2 on the summed loss.
        return LogisticRegression(
            maxIter=settings.logistic_iterations,
            regParam=1 / num_rows,
            standardization=False,
            weightCol="weight",
            tol=_LOGISTIC_TOLERANCE,
        )
    raise ValueError(
        f"the learner must be one of {', '.join(LEARNERS)}, not {learner!r}"
    )


def _drop_summary(model: JavaModel, spark: SparkSession) -> None:
    """Drop the training summary: it references the session, which Spark 4.1 cannot serialize after an Observation."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def fit_learner(
    matrix: TrainingMatrix, learner: str, settings: Settings = STANDARD_SETTINGS
) -> Transformer:
    """Fit one base learner. The fitted model writes its class probabilities to a column named after the learner."""
    model = (
        _build_estimator(learner, settings, matrix.size)
        .setFeaturesCol("vector")
        .fit(matrix.rows)
    )
    _drop_summary(model, matrix.rows.sparkSession)
    return model.setProbabilityCol(learner).setRawPredictionCol("").setPredictionCol("")


def build_pipeline_model(models: Sequence[Transformer]) -> PipelineModel:
    return PipelineModel([_build_assembler(), *models])


def fit_ensemble(
    labelled_df: DataFrame,
    settings: Settings = STANDARD_SETTINGS,
    learners: Sequence[str] = LEARNERS,
) -> PipelineModel:
    """Fit the base learners concurrently on the unscaled features."""
    matrix = build_training_matrix(labelled_df, settings)
    fit_jobs = (partial(fit_learner, matrix, learner, settings) for learner in learners)
    return build_pipeline_model(run_concurrently(labelled_df.sparkSession, *fit_jobs))


def score_with_pipeline(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add each learner's probability and their mean."""
    learners = [model.getProbabilityCol() for model in pipeline.stages[1:]]
    predictions = pipeline.transform(rows).withColumns(
        {vote_column(name): vector_to_array(name)[1] for name in learners}
    )
    return with_soft_vote(predictions.drop("vector", *learners), learners)


def feature_importance(
    labelled_df: DataFrame, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Rank features by random forest Gini importance, with each feature's mean for fraud and non-fraud days."""
    forest = fit_learner(
        build_training_matrix(labelled_df, settings), "forest", settings
    )
    importances = forest.featureImportances.toArray().tolist()
    is_fraud = F.col("label") == 1
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(importance).alias("importance"),
            F.avg(F.when(is_fraud, F.col(name))).alias("fraud_mean"),
            F.avg(F.when(~is_fraud, F.col(name))).alias("honest_mean"),
        )
        for name, importance in zip(MODEL_FEATURES, importances, strict=True)
    )
    stats_df = labelled_df.agg(F.array(*feature_stats).alias("features")).select(
        F.inline("features")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return stats_df.select(
        "feature", "importance", rank.alias("place"), "fraud_mean", "honest_mean"
    )
