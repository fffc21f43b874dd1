"""Streaming jobs that score landed files and JSON requests as they arrive.

Spark's file source skips hidden files, ignores corrected files redelivered to the same path, and keeps every path
in memory. The landing directory is therefore compared with a table of file receipts on each trigger.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callsift.plans import arrivals
from callsift.plans.arrivals import ModelLoader
from callsift.plans.scoring import process_requests
from callsift.sources.landing import Landing
from callsift.sources.receipts import FILES_PER_STEP
from callsift.sources.warehouse import Warehouse
from callsift.streaming.runner import start_polling, start


def score_files(
    landing: Landing,
    load_model: ModelLoader,
    warehouse: Warehouse,
    every: str | None = None,
    baseline: str | None = None,
    days_per_step: int = arrivals.DAYS_PER_STEP,
) -> StreamingQuery:
    """Score each daily file, even if delivered in several parts, and finish its run with a drift check and metrics."""
    poll = partial(
        arrivals.score_arrived_days,
        landing,
        load_model,
        warehouse,
        baseline,
        days_per_step,
    )
    return start_polling("score_files", poll, warehouse, every)


def process_files(
    landing: Landing,
    load_model: ModelLoader,
    warehouse: Warehouse,
    every: str | None = None,
    baseline: str | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> StreamingQuery:
    """Process each landed file in a separate run, even if other files have the same date."""
    poll = partial(
        arrivals.process_arrivals,
        landing,
        load_model,
        warehouse,
        baseline,
        files_per_step,
    )
    return start_polling("process_files", poll, warehouse, every)


def score_requests(
    request_bodies: DataFrame,
    load_model: ModelLoader,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Score each request once. Invalid requests are quarantined and do not stop the stream."""

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        process_requests(batch_df, load_model(), warehouse, increment)

    return start(request_bodies, "score_requests", process_batch, warehouse, every)
