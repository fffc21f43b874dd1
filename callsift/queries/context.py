"""Shared query helpers for creating a scratch warehouse and loading models."""

from pyspark.sql import SparkSession

from callsift.models.catalog import ModelCatalog
from callsift.models.model import Model
from callsift.sources.scratch import new_scratch_path
from callsift.sources.tables import get_table_path
from callsift.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark))


def get_model_catalog(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> ModelCatalog:
    """Return a catalog of the models in the input tables, plus any trained models saved in ``warehouse``."""
    return ModelCatalog(
        spark,
        get_table_path(tables_dir, "model_artifacts"),
        warehouse.models if warehouse else None,
    )


def load_active_model(spark: SparkSession, tables_dir: str) -> Model:
    return get_model_catalog(spark, tables_dir).load()
