"""Test data builders. All phone numbers, handsets and cells are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsift.models.ensemble import Settings
from callsift.models.model import Model
from callsift.schemas import MODEL_FEATURES, RECORD_COLUMNS, to_ddl
from callsift.sources.tables import INPUT_TABLES

DAY_1 = date(2025, 7, 1)
DAY_2 = date(2025, 7, 2)
DAY_3 = date(2025, 7, 3)

FAST_SETTINGS = Settings(
    forest_trees=8, forest_depth=4, boost_stages=3, logistic_iterations=15
)

# Scores 0.1 per outgoing call, so five calls reach the fraud threshold.
CALL_COUNT_MODEL = Model(
    "by-calls",
    lambda df: df.withColumn(
        "fraud_probability", F.least(F.col("call_count_1day") / 10, F.lit(1.0))
    ),
)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return make_df(spark, rows, to_ddl(INPUT_TABLES[name]))


def make_leg(caller, callee, start, duration, **overrides) -> dict:
    """Build a complete leg record. A start time without a date defaults to ``DAY_1``."""
    return dict.fromkeys(RECORD_COLUMNS, "0") | {
        "callingmsisdn": caller,
        "calledmsisdn": callee,
        "datetimeofcall": (
            f"{DAY_1} {start}" if start and len(start) == 8 and ":" in start else start
        ),
        "duration": None if duration is None else float(duration),
        "imei": f"handset-{caller}",
        "globalcellid": "cell-1",
        "feed": "north",
        "batch_date": DAY_1,
        **overrides,
    }


def make_edge_case_legs(count: int, seed: int) -> list[dict]:
    """Generate legs for a few subscribers within seconds of midnight, with many ties, chains, duplicates and gaps."""
    choice = random.Random(seed).choice
    start_times = [f"2025-07-01 23:59:5{second}" for second in range(5, 10)]
    start_times += [
        "2025-07-02 00:00",
        "02-07-2025 00:00:00",
        " 2025-07-02 00:00:01",
        "02-07-2025 00:00:03",
        "soon",
        None,
    ]
    base_legs = [
        make_leg(
            choice([1, 1, 1, 2, 3, None]),
            choice([1, 2, 2, 2, 4, None]),
            choice(start_times),
            choice(
                [0, 0, 1, 1, 1, 2, 3, 0.5, -1, 16, None, float("nan"), float("inf")]
            ),
            imei=choice(["a", "b", "", None]),
            globalcellid=choice(["X", "x", " x", "É", "", None]),
            callingpartyimsi=choice(["01", "1", None]),
            batch_date=choice([DAY_1, DAY_2, DAY_3]),
        )
        for _ in range(count // 2)
    ]
    return [choice(base_legs) for _ in range(count)]


def prediction(
    log_id: int, msisdn: int, day: date, probability: float, **overrides
) -> dict:
    return {
        "log_id": log_id,
        "msisdn": msisdn,
        "activity_date": day,
        "fraud_probability": probability,
        "is_fraud": probability >= 0.5,
        "risk_tier": "HIGH" if probability >= 0.5 else "LOW",
        "model_version": "v1",
        "threshold": 0.5,
        **overrides,
    }


def make_model_artifact(version: str, **overrides) -> dict:
    """Build a serialized ensemble whose trees split only on whether the call count exceeds two."""
    stump = [
        {"feature": "call_count_1day", "cut": 2.0, "lo": 2, "hi": 1},
        {"leaf": 1.0},
        {"leaf": 0.0},
    ]
    return {
        "model_version": version,
        "feature_cols": list(MODEL_FEATURES),
        "forest": [stump, [{"leaf": 0.5}]],
        "boosted": [stump],
        "boost_start": -1.0,
        "weights": [0.0] * len(MODEL_FEATURES),
        "intercept": 0.0,
        **overrides,
    }


def write_csv(
    path: Path, rows: Iterable[Mapping], columns: Sequence[str] = RECORD_COLUMNS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow([name.upper() for name in columns])
        writer.writerows([row[name] for name in columns] for row in rows)
    return str(path)


def list_data_files(table_dir: str) -> set[str]:
    """Return the paths of a table's data files. File names change on every rewrite."""
    return {str(path) for path in Path(table_dir).rglob("part-*")}


# Nine legs that stitch into seven calls and cover both sides of every feature boundary.
EXAMPLE_LEGS = [
    make_leg(1, 2, "10:00:00", 60),
    make_leg(1, 2, "10:01:00", 10),
    make_leg(1, 2, "10:01:10", 5),
    make_leg(1, 2, "10:01:16", 15),
    make_leg(1, 3, "22:00:00", 16),
    make_leg(1, 3, "22:00:10", 30),
    make_leg(1, 2, "23:59:30", 30),
    make_leg(1, 2, "2025-07-02 00:00:00", 20),
    make_leg(2, 1, "06:00:00", 40),
]
