"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from callsift.models.catalog import ModelCatalog
from callsift.models.ensemble import STANDARD_SETTINGS, Settings
from callsift.models.model import Model
from callsift.operators import panels
from callsift.operators.days import day_range
from callsift.operators.sampling import DAILY_SAMPLE_ROWS
from callsift.plans import (
    daily,
    incremental,
    intake,
    monitoring,
    nightly,
    scoring,
    training,
)
from callsift.queries.index import discover_queries
from callsift.schemas import to_ddl
from callsift.session import build_session
from callsift.sources import files, outputs
from callsift.sources.database import LogDatabase
from callsift.sources.feeds import read_feeds, read_suspect_lists
from callsift.sources.landing import Landing
from callsift.sources.tables import (
    INPUT_TABLES,
    empty_table,
    read_table,
    get_table_path,
)
from callsift.sources.warehouse import Warehouse
from callsift.streaming import legs as leg_streams
from callsift.streaming import monitoring as log_streams
from callsift.streaming import scoring as scoring_streams
from callsift.streaming.runner import read_input_stream

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_LEARNER_OPTIONS = {
    name.replace("_", "-"): {
        "type": type(value),
        "default": value,
        "help": f"default {value}",
    }
    for name, value in asdict(STANDARD_SETTINGS).items()
}
_STREAMS = {
    "clean-legs": ("call_legs", leg_streams.clean_legs),
    "stitch-calls": ("call_legs", leg_streams.stitch_calls),
    "activity-features": ("call_legs", leg_streams.activity_features),
    "fraud-rate": ("prediction_log", log_streams.fraud_rate),
    "current-verdicts": ("prediction_log", log_streams.current_verdicts),
}
_OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse": {"help": "the folder that the job writes to"},
    "tables": {
        "help": "the folder of the Parquet input tables; by default the warehouse"
    },
    "feed": {
        "action": "append",
        "help": "a CSV feed of legs, one per region; by default the table call_legs",
    },
    "landed": {
        "action": "store_true",
        "help": "take the legs that ingest has loaded, reading only the days needed",
    },
    "each-file": {
        "action": "store_true",
        "help": "give files that share a date a run each instead of one together",
    },
    "suspects": {
        "action": "append",
        "help": "a regional CSV suspect list; by default the table suspect_reports",
    },
    "input": {"help": "a folder of CSV files of legs"},
    "landing": {"help": "the folder in which call files land"},
    "key": {"help": "a daily file in the landing folder, such as cdrs/2026-03-01.csv"},
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV values",
    },
    "imported-models": {"help": "a Parquet table of ensembles trained elsewhere"},
    "model-version": {"help": "by default the greatest"},
    "baseline": {
        "help": "the Parquet training features against which drift is checked; by default the warehouse's"
    },
    "database": {
        "help": "the JDBC URL of a database with the tables prediction_log and drift_report"
    },
    "date": _DATE_OPTION,
    "from": _DATE_OPTION | {"dest": "first"},
    "to": _DATE_OPTION | {"dest": "last"},
    "size": {
        "type": int,
        "default": DAILY_SAMPLE_ROWS,
        "help": "the most legs in a day's extract",
    },
    "run-id": {"help": "names this run, so that repeating it resumes or replaces it"},
    "redo": {"action": "store_true", "help": "score finished dates again"},
    "strict": {"action": "store_true", "help": "fail on any invalid record"},
    "lookback": {
        "type": int,
        "default": panels.DEFAULT_LOOKBACK_DAYS,
        "help": "in days",
    },
    "tiers": {
        "nargs": "*",
        "default": panels.DEFAULT_TIERS,
        "help": "those on the prediction page; none means all",
    },
    "view": {"choices": list(_STREAMS)},
    "every": {
        "help": "poll at this interval, such as '1 minute'; by default stop when caught up"
    },
    "name": {"help": "the query's name"},
    "output": {
        "help": "a new Parquet folder for the result; by default its first rows are shown"
    },
    **_LEARNER_OPTIONS,
}


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed options for a command, with accessors for the configured inputs."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def tables(self) -> str:
        return self.options.tables or self.options.warehouse

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing, self.options.multiline)

    @property
    def catalog(self) -> ModelCatalog:
        return ModelCatalog(
            self.spark, self.options.imported_models, self.warehouse.models
        )

    @property
    def settings(self) -> Settings:
        return Settings(
            **{name: getattr(self.options, name) for name in asdict(STANDARD_SETTINGS)}
        )

    @property
    def days(self) -> list[date] | None:
        return [self.options.date] if self.options.date else None

    def model(self) -> Model:
        return self.catalog.load(self.options.model_version)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def table_if_any(self, name: str, path: str | None = None) -> DataFrame:
        path = path or get_table_path(self.tables, name)
        schema = INPUT_TABLES[name]
        exists = files.exists(self.spark, path)
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(path)
            if exists
            else empty_table(self.spark, schema)
        )

    def baseline(self) -> str:
        """Return the path of the training baseline in the warehouse, falling back to the input table."""
        warehouse_path = self.warehouse.path(outputs.BASELINE_FEATURES)
        return (
            warehouse_path
            if files.exists(self.spark, warehouse_path)
            else get_table_path(self.tables, "baseline_features")
        )

    def stream(self, name: str) -> DataFrame:
        return read_input_stream(self.spark, get_table_path(self.tables, name), name)

    def legs(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read call legs from the configured source. The result covers ``days`` but may include other dates."""
        if self.options.landed:
            return self.warehouse.read(
                outputs.LANDED_LEGS, outputs.LANDED_LEGS.on(days)
            )
        feeds = self.options.feed
        return (
            read_feeds(self.spark, feeds, multiline=self.options.multiline)
            if feeds
            else self.table("call_legs")
        )

    def suspect_lists(self) -> dict[str, str]:
        """Return the suspect list paths keyed by file stem, or by full path if the stems are not unique."""
        by_name = {PurePosixPath(path).stem: path for path in self.options.suspects}
        return (
            by_name
            if len(by_name) == len(self.options.suspects)
            else {path: path for path in self.options.suspects}
        )

    def reports(self) -> DataFrame:
        if not self.options.suspects:
            return self.table("suspect_reports")
        return read_suspect_lists(
            self.spark, self.suspect_lists(), self.options.multiline
        )


Command = Callable[[Run], DataFrame | None]
_COMMANDS: list[tuple[Command, list[str], list[str]]] = []

_LEG_OPTION_NAMES = "tables feed landed multiline"
_MODEL_OPTION_NAMES = "imported-models model-version"
_LEARNER_OPTION_NAMES = " ".join(_LEARNER_OPTIONS)


def command(required: str, optional: str = "") -> Callable[[Command], Command]:
    """Register a subcommand, given its required and optional option names as space-separated strings."""

    def register(function: Command) -> Command:
        _COMMANDS.append((function, required.split(), optional.split()))
        return function

    return register


@command("warehouse feed", "date size multiline")
def extract(ctx: Run) -> DataFrame:
    """Clean the regional feeds and write a sampled CSV extract for one date or all dates."""
    options = ctx.options
    return intake.extract_feeds(
        options.feed,
        ctx.warehouse,
        options.date,
        options.size,
        multiline=options.multiline,
    )


@command("warehouse landing")
def ingest(ctx: Run) -> DataFrame:
    """Load CSV files from the landing zone into the leg table and reconcile line counts."""
    return intake.ingest_landing(Landing(ctx.spark, ctx.options.landing), ctx.warehouse)


@command("warehouse suspects", "multiline")
def load_suspects(ctx: Run) -> DataFrame:
    """Load and union the regional suspect lists."""
    return intake.load_suspect_lists(
        ctx.suspect_lists(), ctx.warehouse, ctx.options.multiline
    )


@command("warehouse input", "date multiline")
def features(ctx: Run) -> DataFrame:
    """Write activity features to the feature store for one date or all dates."""
    options = ctx.options
    return nightly.build_feature_store(
        options.input, ctx.warehouse, options.date, options.multiline
    ).features


@command("warehouse run-id", _LEG_OPTION_NAMES)
def merge_late(ctx: Run) -> DataFrame:
    """Merge late-arriving legs into the stored activity features."""
    return incremental.merge_late_legs(ctx.legs(), ctx.options.run_id, ctx.warehouse)


@command("warehouse")
def compact(ctx: Run) -> None:
    """Compact accumulated streaming changes into their tables. All streams must be stopped first."""
    for view in (
        incremental.CALLS,
        incremental.ACTIVITY,
        incremental.VERDICTS,
        incremental.FLAGS,
    ):
        ctx.warehouse.compact(view.table)


@command("warehouse landing key", f"baseline multiline {_MODEL_OPTION_NAMES}")
def score_file(ctx: Run) -> DataFrame:
    """Score a daily file, check it for drift, and summarise the run."""
    return daily.score_file(
        ctx.landing, ctx.options.key, ctx.model(), ctx.warehouse, ctx.options.baseline
    )


@command("warehouse run-id", f"date {_LEG_OPTION_NAMES} {_MODEL_OPTION_NAMES}")
def daily_chain(ctx: Run) -> DataFrame:
    """Run the daily pipeline from feeds to extracts, scores and the fraud-rate alert, without sampling."""
    return daily.run_daily_pipeline(
        ctx.legs(ctx.days),
        ctx.model(),
        ctx.warehouse,
        ctx.options.run_id,
        ctx.options.date,
    )


@command("warehouse", f"date {_LEG_OPTION_NAMES} {_MODEL_OPTION_NAMES}")
def nightly_run(ctx: Run) -> DataFrame:
    """Build, score and drift-check the activity features for one date or all dates."""
    return nightly.run_nightly(
        ctx.legs(ctx.days), ctx.baseline(), ctx.model(), ctx.warehouse, ctx.options.date
    )


@command("warehouse from to", f"redo {_LEG_OPTION_NAMES} {_MODEL_OPTION_NAMES}")
def backfill(ctx: Run) -> DataFrame:
    """Backfill scores for a date range, skipping completed dates by default."""
    days = day_range(ctx.options.first, ctx.options.last)
    return daily.backfill(
        ctx.legs(days), ctx.model(), ctx.warehouse, days, ctx.options.redo
    )


@command("warehouse", "tables strict")
def check_records(ctx: Run) -> DataFrame:
    """Validate pre-aggregated records and split them into valid and invalid sets."""
    return scoring.validate_and_write_records(
        ctx.table("usage_records"), ctx.warehouse, ctx.options.strict
    )


@command("warehouse", f"tables {_MODEL_OPTION_NAMES}")
def score_records(ctx: Run) -> DataFrame:
    """Score pre-aggregated records and append them to the prediction log."""
    return scoring.append_to_log(ctx.table("usage_records"), ctx.model(), ctx.warehouse)


@command("warehouse run-id", f"tables {_MODEL_OPTION_NAMES}")
def score_requests(ctx: Run) -> DataFrame:
    """Process a batch of JSON scoring requests."""
    return scoring.process_requests(
        ctx.table("api_requests"), ctx.model(), ctx.warehouse, ctx.options.run_id
    )


@command(
    "warehouse", f"{_LEG_OPTION_NAMES} suspects imported-models {_LEARNER_OPTION_NAMES}"
)
def train(ctx: Run) -> DataFrame:
    """Train and register an ensemble, and promote it if it meets the promotion criteria."""
    return training.train_and_register(
        ctx.legs(), ctx.reports(), ctx.catalog, ctx.warehouse, ctx.settings
    )


@command("warehouse", f"tables date imported-models {_LEARNER_OPTION_NAMES}")
def retrain(ctx: Run) -> DataFrame:
    """Score a daily file (default: yesterday's) and retrain for subsequent dates if its features have drifted."""
    inputs = (
        ctx.table("call_legs"),
        ctx.table("suspect_reports"),
        ctx.spark.read.parquet(ctx.baseline()),
    )
    days = [ctx.options.date or monitoring.utc_yesterday()]
    return training.retrain_on_drift(
        *inputs, ctx.catalog, ctx.warehouse, days, ctx.settings
    )


@command("warehouse", "tables date")
def drift(ctx: Run) -> DataFrame:
    """Check a feature snapshot (default: yesterday's) for drift from the baseline, falling back to logged scores."""
    baseline_df = ctx.table_if_any("baseline_features", ctx.baseline())
    snapshots_df = ctx.table_if_any("feature_snapshots")
    log_df = ctx.table_if_any("prediction_log")
    return monitoring.monitor_drift_with_fallback(
        baseline_df, snapshots_df, log_df, ctx.warehouse, ctx.days
    )


@command("warehouse", "tables")
def audit_log(ctx: Run) -> DataFrame:
    """List caller-days that are missing from the prediction log or were scored before all their legs arrived."""
    return scoring.audit_log(
        ctx.table("call_legs"), ctx.table("prediction_log"), ctx.warehouse
    )


@command("warehouse database", "date")
def export_logs(ctx: Run) -> None:
    """Export the predictions and drift checks for a batch date (default: yesterday) to the log database."""
    days = [ctx.options.date or monitoring.utc_yesterday()]
    database = LogDatabase(ctx.spark, ctx.options.database)
    database.add_predictions(
        ctx.warehouse.read(outputs.PREDICTION_LOG, outputs.PREDICTION_LOG.on(days))
    )
    database.add_drift_checks(
        ctx.warehouse.read(outputs.DRIFT_REPORT, outputs.DRIFT_REPORT.on(days))
    )


@command("warehouse", "tables database date lookback tiers")
def dashboard(ctx: Run) -> DataFrame:
    """Refresh the dashboard panels as of a date (default: today)."""
    as_of = ctx.options.date or monitoring.utc_today()
    lookback = panels.Lookback(as_of, ctx.options.lookback)
    if ctx.options.database:
        database = LogDatabase(ctx.spark, ctx.options.database)
        days = day_range(as_of - timedelta(days=ctx.options.lookback), as_of)
        log_dfs = database.predictions(days), database.drift_checks(days)
    elif ctx.options.tables:
        log_dfs = ctx.table("prediction_log"), ctx.table("drift_report")
    else:
        log_dfs = ctx.warehouse.read(outputs.PREDICTION_LOG), ctx.warehouse.read(
            outputs.DRIFT_REPORT
        )
    return monitoring.refresh_dashboard(
        *log_dfs, ctx.warehouse, lookback, ctx.options.tiers
    )["headline"]


@command(
    "warehouse landing", f"every each-file baseline multiline {_MODEL_OPTION_NAMES}"
)
def stream_files(ctx: Run) -> None:
    """Process each file as it arrives: reject it with a reason, or score it and finalise its run."""
    start_stream = (
        scoring_streams.process_files
        if ctx.options.each_file
        else scoring_streams.score_files
    )
    start_stream(
        ctx.landing, ctx.model, ctx.warehouse, ctx.options.every, ctx.options.baseline
    ).awaitTermination()


@command("warehouse tables", f"every {_MODEL_OPTION_NAMES}")
def stream_requests(ctx: Run) -> None:
    """Process JSON scoring requests as they arrive."""
    requests_df = ctx.stream("api_requests")
    scoring_streams.score_requests(
        requests_df, ctx.model, ctx.warehouse, ctx.options.every
    ).awaitTermination()


@command("warehouse tables", "every")
def stream_confirmations(ctx: Run) -> None:
    """Match fraud flags with suspect reports as records arrive on either stream."""
    log_df = ctx.stream("prediction_log")
    reports_df = ctx.stream("suspect_reports")
    log_streams.stream_confirmed_flags(
        log_df, reports_df, ctx.warehouse, ctx.options.every
    ).awaitTermination()


@command("warehouse tables view", "every")
def stream_view(ctx: Run) -> None:
    """Incrementally update a view of the call legs or the prediction log as files arrive."""
    table, start_stream = _STREAMS[ctx.options.view]
    start_stream(ctx.stream(table), ctx.warehouse, ctx.options.every).awaitTermination()


@command("tables name", "output")
def query(ctx: Run) -> DataFrame | None:
    """Run a predefined query against a directory of tables."""
    queries = discover_queries()
    if ctx.options.name not in queries:
        raise SystemExit(
            f"no query is named {ctx.options.name}; there are: {', '.join(sorted(queries))}"
        )
    result_df = queries[ctx.options.name](ctx.spark, ctx.tables)
    if ctx.options.output is None:
        return result_df
    result_df.write.parquet(ctx.options.output)
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callsift", description="Fraud analytics over telecom call records."
    )
    parser.add_argument(
        "--master", help="such as 'local[*]'; under spark-submit, leave it out"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, required, optional in _COMMANDS:
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=function)
        for name in [*required, *optional]:
            subparser.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callsift").setLevel(logging.INFO)
    result_df = options.command(Run(build_session(options.master), options))
    if result_df is not None:
        result_df.show(truncate=60)
