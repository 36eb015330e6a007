"""Skew-resistant joins that distribute hot keys across the cluster."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    pmod,
    sequence,
    xxhash64,
)

from roamlake.sources.scratch import materialize_and_measure

ROWS_PER_TILE = 1000
ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_ROWS = 100_000
SAMPLED_ROWS_PER_TILE = 20

_SIDES = ("left", "right")


class _SaltPlan(NamedTuple):
    """Salt bucket allocation for skewed keys, in columns prefixed with ``left_`` and ``right_``.

    Each key has ``shared`` buckets numbered from 0 and ``reserved`` buckets with negative numbers.
    Each skewed owner gets ``owned`` consecutive reserved buckets, starting at ``first``.
    """

    per_key: DataFrame
    per_owner: DataFrame | None


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table using null-safe equality.

    Adaptive query execution splits a skewed partition only if the join has its own shuffles. A plain
    join shares the shuffle of an adjacent aggregation on the same key; a null-safe join never does.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``num_rows`` is within the broadcast limit."""
    return broadcast(df) if num_rows <= MAX_BROADCAST_ROWS else df


def repartition_by_workload(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so each task gets a bounded share of ``expected_rows`` downstream.

    Spark sizes tasks by input bytes, which underestimates steps that multiply rows.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, expected_rows // ROWS_PER_TILE
    )
    return df.repartition(
        max(2, parallelism, expected_rows // ROWS_PER_TASK + 1), *keys
    )


def join_both_users(
    pairs_df: DataFrame, users_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``user_left`` and ``user_right`` to ``users_df``, whose first column is the user ID.

    Its other columns are added twice, with the suffixes ``_left`` and ``_right``.
    """
    for side in _SIDES:
        suffixed_df = users_df.toDF(
            *(f"{name}_{side}" for name in ("user", *users_df.columns[1:]))
        )
        pairs_df = skew_join(pairs_df, suffixed_df, f"user_{side}", how)
    return pairs_df


def attach_user_attributes(
    base_df: DataFrame, attribute_dfs: Sequence[DataFrame], on: str = "user_id"
) -> DataFrame:
    """Left join attribute tables that have one row per user. Missing attributes are null."""
    return reduce(
        lambda acc, df: skew_join(acc, df, on, "left"), attribute_dfs, base_df
    )


def pair_up(
    left: DataFrame, right: DataFrame, keys: Sequence[str], owner: str | None = None
) -> DataFrame:
    """Many-to-many inner join on ``keys``; other columns get the suffix ``_left`` or ``_right``.

    A key's cost is the product of its row counts on both sides, so it can overload a task long
    before Spark detects skew by size. Skewed keys are therefore salted on both sides, and each
    combination of a left and a right salt bucket (a tile) gets its own join key.

    With ``owner``, rows with the same value in that column are not paired. Each skewed owner of a
    skewed key gets dedicated buckets that are never joined to each other, so a high-volume account
    does not generate pairs with itself.

    Identical rows hash to the same bucket, so deduplicate the inputs first.
    """
    salt_plan = _estimate_salt_plan(left, right, keys, owner)
    join_keys = list(keys)
    if salt_plan is not None:
        join_keys += ["left_strip", "right_strip"]
        # An explicit count stops Spark from coalescing partitions that are small but costly to join.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = _salt_and_replicate(
            left, salt_plan, keys, owner, "left", "right"
        ).repartition(num_partitions, *join_keys)
        right = _salt_and_replicate(
            right, salt_plan, keys, owner, "right", "left"
        ).repartition(num_partitions, *join_keys)
    pairs_df = _add_column_suffix(left, join_keys, "left").join(
        _add_column_suffix(right, join_keys, "right"), join_keys
    )
    if owner:
        pairs_df = pairs_df.filter(f"{owner}_left != {owner}_right")
    return pairs_df.drop("left_strip", "right_strip")


def _add_column_suffix(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    return df.toDF(*(name if name in keys else f"{name}_{side}" for name in df.columns))


def _estimate_salt_plan(
    left: DataFrame, right: DataFrame, keys: Sequence[str], owner: str | None
) -> _SaltPlan | None:
    """Estimate the salt buckets needed per skewed key and side, or return None if there is no skew.

    The estimate is based on a sample and affects only load balancing, never the join result.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TILE / ROWS_PER_TILE)
    samples_per_bucket = fraction * ROWS_PER_TILE

    def sample_side(df: DataFrame, is_left: int) -> DataFrame:
        return df.sample(fraction, seed=is_left).selectExpr(
            *keys,
            f"{owner or 0} AS held_by",
            f"{is_left} AS lefts",
            f"{1 - is_left} AS rights",
        )

    def bucket_count_sql(sample_count: str) -> str:
        return f"int(greatest(1, ceil(({sample_count}) / {samples_per_bucket}D)))"

    sample_df = sample_side(left, 1).union(sample_side(right, 0))
    count_aggs = [expr("sum(lefts) AS lefts"), expr("sum(rights) AS rights")]
    is_skewed = f"greatest(lefts, rights) > {samples_per_bucket}"
    skewed_keys_df = _materialize_skewed_keys(
        sample_df.groupBy(*keys).agg(*count_aggs).filter(is_skewed)
    )
    if skewed_keys_df is None:
        return None
    skewed_owners_df = None
    if owner:
        cumulative_window = Window.partitionBy(*keys).orderBy("held_by")
        skewed_owners_df = _materialize_skewed_keys(
            sample_df.join(skewed_keys_df, list(keys), "left_semi")
            .groupBy(*keys, "held_by")
            .agg(*count_aggs)
            .filter(f"held_by IS NOT NULL AND {is_skewed}")
            .withColumns(
                {f"{side}_owned": expr(bucket_count_sql(f"{side}s")) for side in _SIDES}
            )
            .withColumns(
                {
                    f"{side}_first": -F.sum(f"{side}_owned").over(cumulative_window)
                    for side in _SIDES
                }
            )
        )
    shared_exprs = [
        f"{bucket_count_sql(f'{side}s')} AS {side}_shared" for side in _SIDES
    ]
    if skewed_owners_df is None:
        zero_reserved_exprs = (f"0 AS {side}_reserved" for side in _SIDES)
        return _SaltPlan(
            skewed_keys_df.selectExpr(*keys, *shared_exprs, *zero_reserved_exprs), None
        )
    reserved_exprs = (
        f"coalesce(-{side}_first, 0) AS {side}_reserved" for side in _SIDES
    )
    negated_counts_df = skewed_owners_df.withColumns(
        {f"{side}s": -col(f"{side}s") for side in _SIDES}
    )
    per_key_df = _materialize_skewed_keys(
        skewed_keys_df.unionByName(negated_counts_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *count_aggs,
            *(F.min(f"{side}_first").alias(f"{side}_first") for side in _SIDES),
        )
        .selectExpr(*keys, *shared_exprs, *reserved_exprs)
    )
    return _SaltPlan(
        per_key_df,
        skewed_owners_df.drop("lefts", "rights").withColumnRenamed("held_by", owner),
    )


def _materialize_skewed_keys(skewed_keys_df: DataFrame) -> DataFrame | None:
    """Materialize the skewed keys so both join sides see the same data. Return None if empty."""
    materialized_df, num_rows = materialize_and_measure(skewed_keys_df, "count(*)")
    return broadcast_if_small(materialized_df, num_rows) if num_rows else None


def _salt_and_replicate(
    df: DataFrame,
    salt_plan: _SaltPlan,
    keys: Sequence[str],
    owner: str | None,
    side: str,
    other: str,
) -> DataFrame:
    """Assign each row a salt bucket and replicate it per bucket it must join on the other side."""
    joined_df = df.join(salt_plan.per_key, list(keys), "left")
    row_hash = xxhash64(*df.columns)
    salt = pmod(row_hash, f"{side}_shared")
    other_salts = sequence(-col(f"{other}_reserved"), col(f"{other}_shared") - 1)
    if salt_plan.per_owner is not None:
        joined_df = joined_df.join(salt_plan.per_owner, [*keys, owner], "left")
        reserved_salt = col(f"{side}_first") + pmod(row_hash, f"{side}_owned")
        salt = coalesce(reserved_salt, salt)
        same_owner_salts = expr(
            f"sequence({other}_first, {other}_first + {other}_owned - 1)"
        )
        other_salts = coalesce(array_except(other_salts, same_owner_salts), other_salts)
    return joined_df.select(
        *df.columns,
        coalesce(salt, expr("0L")).alias(f"{side}_strip"),
        explode(coalesce(other_salts, expr("array(0L)"))).alias(f"{other}_strip"),
    )
