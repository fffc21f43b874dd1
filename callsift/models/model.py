"""The model interface used by scoring jobs, independent of how a model was trained."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.errors import MissingColumnsError
from callsift.functions.values import all_of, is_finite
from callsift.operators.verdicts import DEFAULT_THRESHOLD, with_verdict
from callsift.schemas import MODEL_FEATURES

LEARNERS = ("forest", "boosted", "logistic")


def vote_column(learner: str) -> str:
    return f"p_{learner}"


def with_soft_vote(
    predictions: DataFrame, learners: Sequence[str] = LEARNERS
) -> DataFrame:
    """Add ``fraud_probability``, the unweighted mean of the learners' probabilities."""
    return predictions.withColumn(
        "fraud_probability",
        sum(F.col(vote_column(name)) for name in learners) / len(learners),
    )


@dataclass(frozen=True)
class Model:
    """A versioned scorer and its decision threshold. A scorer is any transformation that adds ``fraud_probability``."""

    version: str
    scorer: Callable[[DataFrame], DataFrame]
    threshold: float = DEFAULT_THRESHOLD
    features: Sequence[str] = tuple(MODEL_FEATURES)

    def _require_features(self, df: DataFrame) -> None:
        columns = set(df.columns)
        if missing := [name for name in self.features if name not in columns]:
            raise MissingColumnsError(f"the input of model {self.version}", missing)

    def can_score(self, df: DataFrame) -> Column:
        """Return a predicate that is true if all of a row's features are finite, and false or null otherwise."""
        self._require_features(df)
        return all_of(is_finite(F.col(name).cast("double")) for name in self.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and, for an ensemble, each learner's probability."""
        self._require_features(df)
        return self.scorer(df)

    def judge(self, df: DataFrame) -> DataFrame:
        """Add the score, the verdict, the risk tier, and this model's version and threshold."""
        return with_verdict(self.score(df), self.version, self.threshold)
