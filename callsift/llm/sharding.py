"""Partition a corpus into shards balanced by bytes, tokens and rows simultaneously, using vector bin packing.

Each group is greedily assigned to the shard whose free capacity has the highest dot product with the group's load
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). This heuristic is sequential, so it runs in two
phases. The few groups that are heavy relative to a shard's capacity are assigned first. The rest are hash-partitioned
into lanes of a few thousand groups, and the lanes fill their shares of the remaining capacity in parallel.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.numbering import add_group_index
from callsift.sources.scratch import materialize

_DIMENSIONS = ("size", "tokens", "rows")
# A group is heavy if it exceeds this fraction of one shard, so there are at most 64 per shard and dimension.
_HEAVY_GROUP_FRACTION = 1 / 64
_LANE_GROUPS_PER_SHARD = 256
_SWEEPS = 8
_SWEEP_GROUPS = 100


def add_shard_metrics(docs: DataFrame) -> DataFrame:
    """Add the columns ``assign_shards`` needs: ``size``, ``tokens`` and a ``group_key`` shared by identical texts.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator, and ``tokens`` counts whitespace-delimited
    words. A null text has the same size and token count as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "group_key": F.xxhash64("text"),
            "size": F.octet_length(text).cast("bigint") + 1,
            "tokens": F.regexp_count(text, F.lit(r"\S+")).cast("bigint"),
        }
    )


def _target_capacity(filled: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the water-filling level per dimension: ``total`` spread evenly, excluding shards already above that level."""
    cumulative = np.sort(filled, axis=0).cumsum(axis=0)
    return (
        (total - cumulative[-1] + cumulative) / np.arange(1, len(filled) + 1)[:, None]
    ).min(axis=0)


def _placement_order(weights: np.ndarray) -> np.ndarray:
    """Order the largest groups first and the rest in several descending sweeps, so that all sizes stay available."""
    largest, rest = np.split(
        np.argsort(-weights, kind="stable"), [len(weights) // (2 * _SWEEPS)]
    )
    num_sweeps = min(len(rest) // _SWEEP_GROUPS + 1, _SWEEPS)
    return np.concatenate(
        [largest, *(rest[start::num_sweeps] for start in range(num_sweeps))]
    )


def place_groups(
    loads: np.ndarray, filled: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return the shard for each load, given the current shard loads in ``filled`` and the final ``total`` across shards.

    Only shards with room for a load's bytes are candidates. If there are none, the one with the most free bytes is used.
    """
    scale = np.maximum(total, 1)
    loads = loads / scale
    filled = filled / scale
    total = total / scale
    capacity = _target_capacity(filled, total)
    shard_ids = np.empty(len(loads), np.int32)
    for index in _placement_order(loads.sum(axis=1)):
        load, free = loads[index], capacity - filled
        has_room = free[:, 0] >= load[0]
        scores = (
            np.where(has_room, free.clip(min=0) @ load, -1)
            if has_room.any()
            else free[:, 0]
        )
        shard_ids[index] = shard = scores.argmax()
        filled[shard] += load
        if (load > free[shard]).any():
            capacity = _target_capacity(filled, total)
    return shard_ids


def _load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS]).astype(
        float
    )


def _place_lane(
    groups: pa.Table, filled: np.ndarray, remaining: np.ndarray
) -> pa.Table:
    """Pack one lane against scaled-down shard loads. Lanes break ties at different shards, so their errors cancel out."""
    groups = groups.sort_by("group_key")
    loads = _load_matrix(groups)
    shard_offset = groups["lane"][0].as_py() % len(filled)
    scaled_filled = (
        np.roll(filled, -shard_offset, axis=0)
        * loads.sum(axis=0)
        / np.maximum(remaining, 1)
    )
    shard_ids = place_groups(
        loads, scaled_filled, scaled_filled.sum(axis=0) + loads.sum(axis=0)
    )
    return pa.table(
        {
            "group_key": groups["group_key"],
            "shard": (shard_ids + shard_offset) % len(filled),
        }
    )


def assign_shards(
    df: DataFrame, num_shards: int, id_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    ``df`` must have the columns from ``add_shard_metrics``; override ``tokens`` or ``group_key`` to customize weighting
    or grouping. Other columns are passed through. Groups are never split, so shards differ by about the size of a small
    group, unless one group is larger than a whole shard. When the dimensions conflict, bytes take priority.

    Null keys form one group and null weights count as 0. Duplicate rows each get a slot. Ties are broken by hashes of
    the key and ``id_columns``, so the result does not depend on input order. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    weighted_df = materialize(
        df.drop("shard", "slot").select(
            F.struct("*").alias("row"),
            F.xxhash64(*id_columns).alias("identity"),
            F.xxhash64("group_key").alias("group_key"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in ("size", "tokens")),
            F.lit(1).alias("rows"),
        )
    )
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _DIMENSIONS]
    groups = materialize(weighted_df.groupBy("group_key").agg(*sum_exprs))
    group_count, *totals = groups.agg(F.count("*"), *sum_exprs).first()
    total = np.array(totals, float)

    shard_fractions = (
        F.col(name) * num_shards / max(dim_total, 1)
        for name, dim_total in zip(_DIMENSIONS, totals)
    )
    is_heavy = F.greatest(*shard_fractions) > _HEAVY_GROUP_FRACTION
    heavy_groups = groups.filter(is_heavy).toArrow().sort_by("group_key")
    filled = np.zeros((num_shards, len(_DIMENSIONS)))
    heavy_shard_ids = place_groups(_load_matrix(heavy_groups), filled, total)
    np.add.at(filled, heavy_shard_ids, _load_matrix(heavy_groups))
    heavy_table = pa.table(
        {"group_key": heavy_groups["group_key"], "shard": heavy_shard_ids}
    )
    heavy_assignments = F.broadcast(spark.createDataFrame(heavy_table))

    num_lanes = max(math.ceil(group_count / (_LANE_GROUPS_PER_SHARD * num_shards)), 1)
    place_lane = partial(
        _place_lane, filled=filled, remaining=total - filled.sum(axis=0)
    )
    groups_by_lane = (
        groups.filter(~is_heavy)
        .withColumn("lane", F.pmod("group_key", F.lit(num_lanes)))
        .groupBy("lane")
    )
    light_assignments = groups_by_lane.applyInArrow(
        lambda lane: place_lane(lane), "group_key bigint, shard int"
    )

    # Hot keys are always heavy groups, so their rows use the broadcast join and cannot skew the shuffle.
    light_df = weighted_df.join(heavy_assignments, "group_key", "left_anti").join(
        light_assignments, "group_key"
    )
    assigned_df = materialize(
        weighted_df.join(heavy_assignments, "group_key")
        .union(light_df)
        .select("row", "identity", "shard")
    )
    estimated_row_counts = dict(
        enumerate(
            np.maximum(filled, _target_capacity(filled, total))[:, -1]
            .astype(int)
            .tolist()
        )
    )
    return add_group_index(
        assigned_df, "shard", estimated_row_counts, ["identity"], "slot"
    ).select("row.*", "shard", "slot")


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, under ``shard=S/part=P/`` and sorted by slot."""
    partitioned_df = assigned_df.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
