"""Profile feature distributions and compare many of them against one baseline, without approximation.

All statistics are computed from counts per distinct value. Nulls, NaN and infinities are excluded.
A "side" is one sample in a comparison: either the baseline or one day of current data.
"""

from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.values import is_finite
from callsift.operators.ordered import (
    percentile_from_running_totals,
    with_running_totals,
    cumulative_window,
    bucket_by_value,
)
from callsift.schemas import to_ddl
from callsift.sources.scratch import materialize

_BASELINE_SIDE = ""
_SLICE_STATS_FIELDS = (
    {"side": "string", "feature": "int"}
    | dict.fromkeys(
        ["baseline_rows", "current_rows", "distinct_values", "new_values"], "bigint"
    )
    | dict.fromkeys(
        [
            "current_mean",
            "variance",
            "distance",
            "largest_gap",
            "divergence",
            "chi_square",
            "z",
        ],
        "double",
    )
)


def unpivot_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with ``keys`` and the ``feature`` index, which is smaller than a name."""
    feature_array = F.array(*features).cast("array<double>")
    return df.select(
        *keys, F.posexplode(feature_array).alias("feature", "value")
    ).where(is_finite("value"))


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the index in ``feature`` with the feature name."""
    return df.withColumn(
        "feature", F.get(F.lit(list(features)).cast("array<string>"), "feature")
    )


def profile_features(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Compute the missing-value count, moments and quartiles per ``key`` and feature."""
    value = F.col("value")
    count = F.col("count")
    group_keys = [key, "feature"]
    counts = (
        unpivot_features(df, [key], features)
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("mass", value * count)
    )
    mean = F.col("mass_total") / F.col("count_total")
    stddev = F.sqrt(F.sum(count / F.col("count_total") * F.pow(value - mean, 2)))
    stats = (
        with_running_totals(counts, group_keys, "value", ["count", "mass"])
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("present_rows"),
            F.count("*").alias("distinct_values"),
            F.max(mean).alias("mean_value"),
            F.when(F.count("*") > 1, stddev).otherwise(0.0).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                percentile_from_running_totals(percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            F.max(value).alias("max_value"),
        )
    )
    row_counts = df.groupBy(key).agg(F.count("*").alias("total_rows"))
    all_groups = row_counts.withColumn(
        "feature", F.explode(F.lit(list(range(len(features)))))
    )
    filled = all_groups.join(stats, group_keys, "left").fillna(
        0, ["present_rows", "distinct_values"]
    )
    missing_rows = (F.col("total_rows") - F.col("present_rows")).alias("missing_rows")
    stat_columns = stats.drop(*group_keys, "present_rows").columns
    return with_feature_names(filled, features).select(
        *group_keys, "total_rows", missing_rows, *stat_columns
    )


def _max_per_side(
    side_ids: np.ndarray, values: np.ndarray, num_sides: int
) -> np.ndarray:
    maxima = np.zeros(num_sides)
    np.maximum.at(maxima, side_ids, values)
    return maxima


def _z_scores(
    expected: np.ndarray, observed: np.ndarray | int, n: int, m: np.ndarray
) -> np.ndarray:
    pooled = (expected + observed) / (n + m)
    std_errors = np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return np.divide(
        np.abs(expected / n - observed / m),
        std_errors,
        out=np.zeros(len(std_errors)),
        where=std_errors > 0,
    )


def _additive_stats(
    baseline: pd.DataFrame, n: int, current: pd.DataFrame, totals: np.ndarray
) -> dict[str, Any]:
    """Compute the statistics that accumulate per value. Baseline values absent from a side contribute in aggregate."""
    side_ids = current["owner"].to_numpy()
    values = current["value"].to_numpy(float)
    observed = current["rows"].to_numpy(float)
    indices = pd.Index(baseline["value"].to_numpy(float)).get_indexer(values)
    counts = np.append(baseline["rows"], 0.0)
    in_baseline = indices >= 0
    expected = counts[indices]
    m = totals[side_ids]
    p, q = expected / n, observed / m

    def sum_per_side(terms: np.ndarray) -> np.ndarray:
        return np.bincount(side_ids, terms, len(totals))

    absent_mass = (counts.sum() - sum_per_side(expected)) / n
    # Among the values absent from a side, the most frequent one in the baseline has the largest z-score.
    frequency_order = np.argsort(-counts)
    matched_ids = side_ids[in_baseline]
    ranks = frequency_order.argsort()[indices[in_baseline]]
    in_rank_prefix = ranks[np.lexsort((ranks, matched_ids))] == np.arange(
        len(ranks)
    ) - matched_ids.searchsorted(matched_ids)
    max_absent_count = counts[
        frequency_order[np.bincount(matched_ids[in_rank_prefix], minlength=len(totals))]
    ]

    new_values = np.bincount(side_ids[~in_baseline], minlength=len(totals))
    divergence_terms = q * np.log(2 * q / (p + q)) + p * np.log(
        np.where(in_baseline, 2 * p / (p + q), 1)
    )
    z = _max_per_side(side_ids, _z_scores(expected, observed, n, m), len(totals))
    return {
        "baseline_rows": n,
        "current_rows": totals,
        "distinct_values": len(baseline) + new_values,
        "new_values": new_values,
        "current_mean": sum_per_side(q * values),
        "divergence": (sum_per_side(divergence_terms) + absent_mass * np.log(2)) / 2,
        "chi_square": totals
        * (sum_per_side((q - p) ** 2 / np.where(in_baseline, p, np.inf)) + absent_mass),
        "z": np.maximum(z, _z_scores(max_absent_count, 0, n, totals)),
    }


def _cdf_segments(
    current: pd.DataFrame, side_stats: pd.DataFrame, low: float, high: float
) -> tuple[np.ndarray, ...]:
    """Return the side index, start, end and CDF value of each constant segment of each side's empirical CDF."""
    offsets = current["owner"].to_numpy().searchsorted(np.arange(len(side_stats)))
    side_ids = np.insert(
        current["owner"].to_numpy(), offsets, np.arange(len(side_stats))
    )
    starts = np.insert(current["value"].to_numpy(float), offsets, low)
    ends = np.where(np.diff(side_ids, append=-1) == 0, np.roll(starts, -1), high)
    counts = pd.Series(
        np.insert(
            current["rows"].to_numpy(np.int64), offsets, side_stats["before"].to_numpy()
        )
    )
    return (
        side_ids,
        starts,
        ends,
        counts.groupby(side_ids).cumsum().to_numpy()
        / side_stats["total"].to_numpy()[side_ids],
    )


def _cdf_distances(
    edges: np.ndarray,
    baseline_cdf: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    segment_cdf: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the area and maximum gap between each segment and the step function ``baseline_cdf`` over ``edges``."""
    last = edges[1:-1].searchsorted(ends)
    first = np.minimum(edges[1:-1].searchsorted(starts, "right"), last)
    first_gap = np.abs(baseline_cdf[first] - segment_cdf)
    last_gap = np.abs(baseline_cdf[last] - segment_cdf)
    areas = first_gap * np.where(
        first_gap > 0, np.minimum(edges[first + 1], ends) - starts, 0
    )
    areas += last_gap * np.where((last_gap > 0) & (last > first), ends - edges[last], 0)

    # Integrate the baseline CDF from the middle outwards, so that an outlier causes no precision loss in other steps.
    step_areas = baseline_cdf[1:-1] * np.diff(edges[1:-1].astype(np.longdouble))
    lower, upper = np.array_split(step_areas, 2)
    integral = np.concatenate([[0], -lower[::-1].cumsum()[::-1], [0], upper.cumsum()])
    has_interior = last > first + 1
    left = first[has_interior] + 1
    right = last[has_interior]
    level = segment_cdf[has_interior]
    crossing = baseline_cdf.searchsorted(level).clip(left, right)
    for start, end in ((left, crossing), (crossing, right)):
        areas[has_interior] += np.abs(
            integral[end]
            - integral[start]
            - level * (edges[end].astype(np.longdouble) - edges[start])
        )
    return areas, np.maximum(first_gap, last_gap)


def _compare_slice(
    counts: pd.DataFrame, side_stats: pd.DataFrame, bounds: Sequence[float]
) -> pd.DataFrame:
    """Compute the partial statistics comparing each side with the baseline for one slice of one feature's values.

    The baseline's cumulative sums are computed once and then only searched, so the cost of each side scales with
    its own number of values.
    """
    is_baseline = side_stats["side"] == _BASELINE_SIDE
    if is_baseline.all() or not is_baseline.any():
        return pd.DataFrame()
    baseline_stats = next(side_stats[is_baseline].itertuples())
    side_stats = side_stats[~is_baseline]
    counts = counts.assign(
        owner=pd.Index(side_stats["side"]).get_indexer(counts["side"])
    )
    counts = counts.iloc[np.lexsort((counts["value"], counts["owner"]))]
    baseline = counts[counts["owner"] < 0]
    current = counts[counts["owner"] >= 0]

    values = baseline["value"].to_numpy(float)
    frequencies = baseline["rows"].to_numpy(float)
    low, high = bounds[baseline_stats.slice : baseline_stats.slice + 2]
    side_ids, *segments = _cdf_segments(current, side_stats, low, high)
    baseline_cdf = (
        np.append(baseline_stats.before, frequencies).cumsum() / baseline_stats.total
    )
    areas, gaps = _cdf_distances(
        np.concatenate([[low], values, [high]]), baseline_cdf, *segments
    )
    initial_gaps = np.abs(
        baseline_cdf[0]
        - side_stats["before"].to_numpy() / side_stats["total"].to_numpy()
    )
    return pd.DataFrame(
        {
            "side": side_stats["side"].to_numpy(),
            "feature": baseline_stats.feature,
            "variance": frequencies
            / baseline_stats.total
            @ (values - baseline_stats.mean) ** 2,
            "distance": np.bincount(side_ids, areas),
            "largest_gap": np.maximum(
                _max_per_side(side_ids, gaps, len(side_stats)), initial_gaps
            ),
            **_additive_stats(
                baseline, baseline_stats.total, current, side_stats["total"].to_numpy()
            ),
        }
    )


def _side_slice_stats(sliced: DataFrame, num_slices: int) -> DataFrame:
    """Per feature, side and slice (even if empty), compute the row count ``before`` it and the side's total and mean."""
    own_slice = F.col("own_slice")
    row_count = F.col("rows")
    slice_totals = sliced.groupBy(
        "feature", "side", F.col("slice").alias("own_slice")
    ).agg(
        F.sum(row_count).alias("rows"), F.sum(row_count * F.col("value")).alias("mass")
    )
    slice_window = Window.partitionBy("feature", "side").orderBy(own_slice)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_covered = F.when(
        F.lead(own_slice).over(slice_window).isNull(), num_slices - 1
    ).otherwise(own_slice)
    gap_filled = slice_totals.withColumns(
        {
            "covered": F.sequence(
                F.lag(own_slice, 1, -1).over(slice_window) + 1, last_covered
            ),
            "so_far": F.sum(row_count).over(cumulative_window(slice_window)),
            "total": F.sum(row_count).over(full_window),
            "mean": F.sum("mass").over(full_window)
            / F.sum(row_count).over(full_window),
        }
    ).withColumn("slice", F.explode("covered"))
    rows_before = F.col("so_far") - F.when(
        F.col("slice") <= own_slice, row_count
    ).otherwise(0)
    return gap_filled.select(
        "feature", "slice", "side", rows_before.alias("before"), "total", "mean"
    )


def compare_distributions(
    baseline: DataFrame, current: DataFrame, day_column: str, features: Sequence[str]
) -> DataFrame:
    """Compute sample sizes and raw drift statistics per day of ``current`` and feature with values on both sides.

    The value counts are range-partitioned into slices, and a task compares one slice of the baseline with the same
    slice of every day. The baseline is thus counted, materialized and shuffled once, regardless of the number of days.
    """
    expected = unpivot_features(
        baseline.withColumn("side", F.lit(_BASELINE_SIDE)), ["side"], features
    )
    observed = unpivot_features(
        current.withColumn("side", F.col(day_column).cast("string")), ["side"], features
    ).dropna()
    counts = materialize(
        expected.union(observed)
        .groupBy("feature", "side", "value")
        .agg(F.count("*").alias("rows"))
    )
    sliced, bounds = bucket_by_value(counts, ["feature"], "value")

    side_stats = _side_slice_stats(sliced, len(bounds) - 1)
    cogrouped = sliced.groupBy("feature", "slice").cogroup(
        side_stats.toDF(*side_stats.columns).groupBy("feature", "slice")
    )
    partials = cogrouped.applyInPandas(
        lambda values, stats: _compare_slice(values, stats, bounds),
        to_ddl(_SLICE_STATS_FIELDS),
    )
    comparison = partials.groupBy(
        F.col("side").cast(current.schema[day_column].dataType).alias(day_column),
        "feature",
    ).agg(
        *(
            F.max(name).alias(name)
            for name in ("baseline_rows", "current_rows", "largest_gap", "z")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("distinct_values", "current_mean", "distance", "divergence")
        ),
        F.sqrt(F.sum("variance")).alias("baseline_spread"),
        F.when(F.sum("new_values") == 0, F.sum("chi_square")).alias("chi_square"),
    )
    return with_feature_names(comparison, features)
