"""Tables that are kept up to date as their input arrives in increments, in any order and however late.

Exact distinct counts and stitched calls cannot be patched from their old values alone. So the input rows are
kept in a ledger by day, sorted by number, and an increment derives the rows of the keys that it touches anew.
It writes only those, as changes beside the table, and a day that has gathered many changes is compacted.
Other days are neither read nor written, and nothing is held in executor memory between increments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.activity import summarize_activity, usable_legs
from callsift.operators.days import distinct_days
from callsift.operators.labels import with_membership_flag
from callsift.operators.skew import find_hot_keys, prefilter_scan, salted_join
from callsift.operators.stitching import stitch
from callsift.operators.verdicts import LOG_KEY, confirmed_flags, current_verdicts
from callsift.schemas import ACTIVITY_COLUMNS, CALLEE, CALLER, SUBSCRIBER_DAY
from callsift.sources import outputs
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Table, Warehouse

# An increment that brings more than this share of a day touches so many keys that the day is derived whole.
_SMALL_INCREMENT_RATIO = 0.1
# Days that are rewritten anyway are patched for up to so many rows. Picking out the history of more keys
# shuffles the ledger more often than deriving the days whole does.
_MAX_ROWS_TO_PATCH = 10_000


@dataclass(frozen=True)
class IncrementalTable:
    """A table that always equals ``derive`` applied to all the rows merged so far.

    ``touches`` lists, for each key of the table that a ledger row contributes to, the columns that hold it,
    a number first. A day is compacted once it has gathered ``most_changes``. ``clustered`` says that ``derive``
    leaves only a day or two in each task.
    """

    table: Table
    ledger: Table
    derive: Callable[[DataFrame], DataFrame]
    touches: Sequence[Sequence[str]]
    most_changes: int = 32
    clustered: bool = False

    def merge(
        self,
        rows: DataFrame,
        increment: str,
        warehouse: Warehouse,
        compact: bool = False,
    ) -> None:
        """Merge in the rows of the named increment. One that was merged before is ignored.

        ``compact`` leaves no changes beside the days touched, for readers that open the table's files directly.
        """
        progress = warehouse.progress(self.table.name)
        if progress.has(f"{increment}-merged"):
            return
        # An attempt that stopped halfway may have left days incomplete, so their rows cannot be carried over.
        first_attempt = not progress.has(f"{increment}-begun")
        progress.mark(f"{increment}-begun")

        days = self._enter(rows, increment, warehouse, None)
        light_days = (
            self._lightly_touched(days, increment, warehouse)
            if first_attempt and days
            else []
        )
        if compact and light_days:
            arrived = warehouse.read(
                self.ledger, self.ledger.on(light_days, increment=increment)
            )
            light_days = light_days if arrived.count() <= _MAX_ROWS_TO_PATCH else []
        self._derive_days(sorted(set(days) - set(light_days)), warehouse)
        if light_days:
            changed = self._changed_rows(light_days, increment, warehouse)
            gathered = warehouse.upsert(self.table, changed, light_days)
            crowded = [
                day
                for day, changes in gathered.items()
                if compact or changes >= self.most_changes
            ]
            warehouse.compact(self.table, crowded)
        progress.mark(f"{increment}-merged")

    def restate(
        self,
        rows: DataFrame,
        increment: str,
        warehouse: Warehouse,
        days: Sequence[date] | None,
    ) -> DataFrame:
        """Replace what this increment brought for ``days``, or for all, and return those days derived whole."""
        self._derive_days(self._enter(rows, increment, warehouse, days), warehouse)
        return warehouse.read(self.table, self.table.on(days))

    def _enter(
        self,
        rows: DataFrame,
        increment: str,
        warehouse: Warehouse,
        days: Sequence[date] | None,
    ) -> list[date]:
        own = self.ledger.on(days, increment=increment)
        is_one_day = days is not None and len(days) == 1
        warehouse.replace(
            self.ledger,
            rows.withColumn("increment", F.lit(increment)),
            own,
            clustered=is_one_day,
        )
        return warehouse.days(self.ledger, own)

    def _derive_days(self, days: Sequence[date], warehouse: Warehouse) -> None:
        if days:
            history = warehouse.read(self.ledger, self.ledger.on(days)).drop(
                "increment"
            )
            warehouse.overwrite(
                self.table, self.derive(history), self.table.on(days), self.clustered
            )

    def _lightly_touched(
        self, days: Sequence[date], increment: str, warehouse: Warehouse
    ) -> list[date]:
        new_share = F.avg((F.col("increment") == increment).cast("int")).alias(
            "new_share"
        )
        shares = (
            warehouse.read(self.ledger, self.ledger.on(days))
            .groupBy(self.ledger.day)
            .agg(new_share)
        )
        return distinct_days(
            shares.filter(F.col("new_share") <= _SMALL_INCREMENT_RATIO), self.ledger.day
        )

    def _changed_rows(
        self, days: Sequence[date], increment: str, warehouse: Warehouse
    ) -> DataFrame:
        """The rows of the keys that the increment touches on ``days``, derived from those keys' history alone."""
        key = list(self.table.key)
        touched = F.array(
            *(
                F.struct(*(F.col(a).alias(b) for a, b in zip(columns, key)))
                for columns in self.touches
            )
        )
        arrived = warehouse.read(self.ledger, self.ledger.on(days, increment=increment))
        changed = materialize(arrived.select(F.inline(touched)).distinct())

        ledger = warehouse.read(self.ledger, self.ledger.on(days)).drop("increment")
        history = candidates = prefilter_scan(
            ledger, [columns[0] for columns in self.touches], changed.select(key[0])
        )
        marks = [f"touches_{index}" for index in range(len(self.touches))]
        for mark, columns in zip(marks, self.touches):
            members = changed.toDF(*columns).withColumn(mark, F.lit(True))
            history = salted_join(
                history, members, columns, find_hot_keys(candidates, columns), "left"
            )
        needed = materialize(history.filter(F.coalesce(*marks)).drop(*marks))
        return self.derive(needed).join(changed, key, "left_semi")


CALLS = IncrementalTable(
    outputs.STITCHED_CALLS,
    outputs.STITCH_LEDGER,
    stitch,
    [outputs.STITCHED_CALLS.key],
    clustered=True,
)
VERDICTS = IncrementalTable(
    outputs.CURRENT_VERDICTS, outputs.VERDICT_LEDGER, current_verdicts, [LOG_KEY]
)
FLAGS = IncrementalTable(
    outputs.CONFIRMED_FLAGS, outputs.FLAG_LEDGER, confirmed_flags, [LOG_KEY]
)
ACTIVITY = IncrementalTable(
    outputs.ACTIVITY_FEATURES,
    outputs.ACTIVITY_LEDGER,
    summarize_activity,
    [(CALLER, "call_date"), (CALLEE, "call_date")],
    clustered=True,
)


def store_activity(
    legs: DataFrame, warehouse: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Build the feature store's ``days``, or all, from the raw legs of those days.

    A rerun replaces the legs that it was given before. Legs that were merged late or streamed in still count.
    """
    return ACTIVITY.restate(usable_legs(legs), "feature-job", warehouse, days)


def merge_activity(legs: DataFrame, increment: str, warehouse: Warehouse) -> None:
    """Merge raw legs into the stored activity features of their callers and their callees."""
    ACTIVITY.merge(usable_legs(legs), increment, warehouse)


def _find_changed_subscriber_days(late: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The subscriber-days to which these legs add something that the store has not seen."""
    days = distinct_days(late, "call_date")
    ledger = prefilter_scan(
        warehouse.read(ACTIVITY.ledger, ACTIVITY.ledger.on(days)),
        [CALLER],
        late.select(CALLER),
    )
    seen = ledger.join(late, list(ACTIVITY_COLUMNS), "left_semi")
    added = late.join(
        seen.select(*ACTIVITY_COLUMNS).distinct(), list(ACTIVITY_COLUMNS), "left_anti"
    )
    ends = added.select(
        F.explode(F.array_distinct(F.array(CALLER, CALLEE))).alias("msisdn"),
        "call_date",
    )
    counts = ends.groupBy(*SUBSCRIBER_DAY).agg(F.count("*").alias("added_legs"))
    stored = warehouse.read(ACTIVITY.table, ACTIVITY.table.on(days)).select(
        *SUBSCRIBER_DAY
    )
    action = F.when(F.col("stored"), "updated").otherwise("inserted")
    return with_membership_flag(counts, stored, "stored").withColumn(
        "merge_action", action
    )


def merge_late_legs(legs: DataFrame, increment: str, warehouse: Warehouse) -> DataFrame:
    """Repair the feature store with late legs, and return the subscriber-days that gained a leg."""
    own = outputs.LATE_LEG_CHANGES.on(increment=increment)
    late = materialize(usable_legs(legs).distinct())
    progress = warehouse.progress(outputs.LATE_LEG_CHANGES.name)
    # Once the merge has begun, the store no longer tells what these legs change.
    if not progress.has(increment):
        changes = _find_changed_subscriber_days(late, warehouse).withColumn(
            "increment", F.lit(increment)
        )
        warehouse.replace(outputs.LATE_LEG_CHANGES, changes, own)
        progress.mark(increment)
    ACTIVITY.merge(late, f"late-{increment}", warehouse, compact=True)
    return warehouse.read(outputs.LATE_LEG_CHANGES, own).drop("increment")
