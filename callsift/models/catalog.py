"""Model registry: storage, version resolution for scoring, and promotion to production."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.errors import ModelNotFoundError
from callsift.models.ensemble import score_with_pipeline
from callsift.models.model import Model
from callsift.models.portable import score_with_artifact
from callsift.operators.verdicts import DEFAULT_THRESHOLD
from callsift.schemas import MODEL_CARD_SCHEMA, to_ddl
from callsift.sources import files
from callsift.sources.tables import INPUT_TABLES, empty_table

# Minimum F1 for promoting a new version, regardless of how the current production model performs.
PROMOTION_F1 = 0.80
VERSION_PREFIX = "vote_1day_"

_MODEL_CARD_FILE = "metrics.json"
_TIMESTAMPED_VERSION_PATTERN = re.compile(r"(.*_)(2[0-9]{7}_[0-9]{6})", re.DOTALL)


@dataclass(frozen=True)
class ModelCatalog:
    """A catalog backed by a Parquet table of ``imported`` ensembles and a directory of locally ``trained`` models.

    Each trained model is a directory with an MLlib pipeline and a JSON model card. The card is written last,
    so a model from an interrupted training run is never visible.
    """

    spark: SparkSession
    imported: str | None = None
    trained: str | None = None

    def _entries(self) -> DataFrame:
        """Return one row per model, using the imported table's schema. Tree columns are null for trained models."""
        schema = INPUT_TABLES["model_artifacts"]
        reader = self.spark.read.schema(to_ddl(schema))
        entries = (
            reader.parquet(self.imported)
            if self.imported
            else empty_table(self.spark, schema)
        )
        if self.trained and (
            card_paths := files.expand_glob(
                self.spark, f"{self.trained}/*/{_MODEL_CARD_FILE}"
            )
        ):
            entries = entries.union(
                reader.json(card_paths, multiLine=True).dropna(subset=["model_version"])
            )
        return entries

    def cards(self) -> DataFrame:
        """Return each model's version, timestamp, threshold, metrics and feature list."""
        return self._entries().select(*MODEL_CARD_SCHEMA)

    def _model(self, entry: Mapping[str, Any]) -> Model:
        version = entry["model_version"]
        if entry["forest"] is None:
            scorer = partial(score_with_pipeline, self.load_pipeline(version))
        else:
            scorer = partial(score_with_artifact, entry)
        threshold = (
            DEFAULT_THRESHOLD if entry["threshold"] is None else entry["threshold"]
        )
        return Model(version, scorer, threshold, tuple(entry["feature_cols"]))

    def load(self, version: str | None = None) -> Model:
        """Load the given version, defaulting to the active model (the highest version)."""
        entries = (
            self._entries()
            if version is None
            else self._entries().filter(F.col("model_version") == version)
        )
        matches = (
            entries.orderBy(F.desc("model_version")).limit(1).toArrow().to_pylist()
        )
        if not matches:
            locations = " or ".join(filter(None, [self.imported, self.trained]))
            raise ModelNotFoundError(
                f"no model {f'of version {version} ' if version else ''}in {locations}"
            )
        return self._model(matches[0])

    def load_all(self) -> list[Model]:
        return [self._model(entry) for entry in self._entries().toArrow().to_pylist()]

    def new_version(self, now: datetime) -> str:
        """Generate a version name for a model trained at ``now`` that sorts after every existing version."""
        timestamp = f"{now:%Y%m%d_%H%M%S}"
        latest_version = self.cards().agg(F.max("model_version")).first()[0] or ""
        if VERSION_PREFIX + timestamp > latest_version:
            return VERSION_PREFIX + timestamp
        if not (match := _TIMESTAMPED_VERSION_PATTERN.fullmatch(latest_version)):
            return f"{latest_version}_{timestamp}"
        # Replace the timestamp instead of appending so names don't keep growing. A future timestamp is incremented.
        digits = str(
            max(int(timestamp.replace("_", "")), int(match[2].replace("_", "")) + 1)
        )
        return f"{match[1]}{digits[:8]}_{digits[8:]}"

    def _folder(self, version: str) -> str:
        if not self.trained:
            raise ValueError("this catalog has no folder for trained models")
        return f"{self.trained}/{quote(version, safe='')}"

    def save_pipeline(self, version: str, pipeline: PipelineModel) -> None:
        pipeline.save(f"{self._folder(version)}/pipeline")

    def load_pipeline(self, version: str) -> PipelineModel:
        return PipelineModel.load(f"{self._folder(version)}/pipeline")

    def publish(self, card: Mapping[str, Any]) -> None:
        """Write the model card for a saved pipeline, making the model visible in the catalog."""
        card_json = json.dumps(
            {name: card[name] for name in MODEL_CARD_SCHEMA},
            indent=2,
            default=datetime.isoformat,
        )
        files.write_text(
            self.spark,
            f"{self._folder(card['model_version'])}/{_MODEL_CARD_FILE}",
            card_json,
        )


def model_stages(cards: DataFrame, promotion_f1: float = PROMOTION_F1) -> DataFrame:
    """Return each version's stage after registering all versions in order. Each promotion archives the previous one."""
    version = F.col("model_version")
    all_models = Window.partitionBy()
    promoted = F.coalesce((F.col("f1") >= promotion_f1) & ~F.isnan("f1"), F.lit(False))
    in_production = version == F.max(F.when(promoted, version)).over(all_models)
    return cards.select(
        version,
        "f1",
        promoted.alias("promoted"),
        F.when(in_production, "Production")
        .when(promoted, "Archived")
        .otherwise("None")
        .alias("stage"),
        (version == F.max(version).over(all_models)).alias("is_active"),
        F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.size("feature_cols").alias("feature_count"),
    )
