"""JDBC storage for the prediction and drift logs, for teams whose dashboards query a relational database.

The database generates each row's ``id`` and timestamp, and stores ``activity_date`` in a column named ``date``.
The JDBC driver JAR must be on Spark's classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callsift.operators.days import distinct_days
from callsift.operators.verdicts import LOG_KEY, filter_unlogged
from callsift.schemas import DRIFT_LOG_SCHEMA, PREDICTION_LOG_SCHEMA, VERDICT
from callsift.sources.scratch import materialize
from callsift.sources.tables import conform_to_schema


@dataclass(frozen=True)
class LogDatabase:
    """Log store configured with a JDBC ``url``, connection ``properties`` and a limit on concurrent ``writers``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8

    def _read(self, table: str, day_column: str, days: Sequence[date]) -> DataFrame:
        partition_predicates = [
            f"{day_column} = DATE '{day.isoformat()}'" for day in days
        ]
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=partition_predicates,
            properties=dict(self.properties),
        )

    def _append(self, table: str, df: DataFrame) -> None:
        # The DataFrame's lineage reads the target table, so materialize it before the write modifies that table.
        materialize(df).repartition(self.writers).write.jdbc(
            self.url, table, "append", dict(self.properties)
        )

    def predictions(self, days: Sequence[date]) -> DataFrame:
        """Read the logged predictions for the given days, conformed to the ``prediction_log`` schema."""
        df = self._read("prediction_log", "date", days).withColumnsRenamed(
            {"id": "log_id", "date": "activity_date"}
        )
        return conform_to_schema(df, PREDICTION_LOG_SCHEMA)

    def drift_checks(self, days: Sequence[date]) -> DataFrame:
        """Read the logged drift checks for the given days, conformed to the ``drift_report`` schema."""
        df = self._read("drift_report", "report_date", days).withColumnRenamed(
            "id", "report_id"
        )
        return conform_to_schema(df, DRIFT_LOG_SCHEMA)

    def add_predictions(self, scores_df: DataFrame) -> None:
        """Append scores, skipping those already logged for the same model version."""
        new_df = filter_unlogged(
            scores_df, self.predictions(distinct_days(scores_df, "activity_date"))
        )
        self._append(
            "prediction_log",
            new_df.select(*LOG_KEY, *VERDICT).withColumnRenamed(
                "activity_date", "date"
            ),
        )

    def add_drift_checks(self, checks_df: DataFrame) -> None:
        """Append drift checks, skipping those already logged for the same report date and feature."""
        join_keys = ["report_date", "feature"]
        new_df = checks_df.join(
            self.drift_checks(distinct_days(checks_df, "report_date")),
            join_keys,
            "left_anti",
        )
        self._append(
            "drift_report", new_df.select(*join_keys, "drift_score", "drift_detected")
        )
