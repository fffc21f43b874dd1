"""Consecutive row numbering within a small number of arbitrarily large groups."""

import json
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.columns import unique_column_name
from callsift.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 64


def add_group_index(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a consecutive 0-based index within each ``group_col`` value (a small non-negative integer).

    ``group_sizes`` gives the estimated row count per group. Large groups are split into buckets by a hash of
    ``id_cols``; each bucket is numbered independently and offset by the rows in the preceding buckets. The offset
    table has at most one row per group plus 64 per shuffle partition, so it is computed on the driver and broadcast.
    ``df`` is evaluated twice and must be deterministic.
    """
    rows_per_bucket = max(
        sum(group_sizes.values())
        / (_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
        1,
    )
    buckets_per_group = [
        max(math.ceil(group_sizes.get(group, 0) / rows_per_bucket), 1)
        for group in range(max(group_sizes, default=0) + 1)
    ]
    num_buckets = F.from_json(F.lit(json.dumps(buckets_per_group)), "array<int>")[
        F.col(group_col)
    ]

    bucket_col = unique_column_name(df, "bucket")
    offset_col = unique_column_name(df, "bucket_start")
    bucketed = df.withColumn(bucket_col, F.pmod(F.xxhash64(*id_cols), num_buckets))
    bucket_stats = (
        bucketed.groupBy(group_col, bucket_col)
        .count()
        .toArrow()
        .sort_by([(group_col, "ascending"), (bucket_col, "ascending")])
    )
    groups = bucket_stats[group_col].to_numpy()
    bucket_sizes = bucket_stats["count"].to_numpy()
    prefix_sums = bucket_sizes.cumsum() - bucket_sizes
    offset_table = bucket_stats.drop_columns("count").append_column(
        offset_col, pa.array(prefix_sums - prefix_sums[groups.searchsorted(groups)])
    )
    offsets_df = df.sparkSession.createDataFrame(offset_table)
    local_index = (
        F.row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*id_cols))
        - 1
    )
    return (
        bucketed.join(F.broadcast(offsets_df), [group_col, bucket_col])
        .withColumn(output_col, F.col(offset_col) + local_index)
        .drop(bucket_col, offset_col)
    )
