"""Diff and upsert operations on two versions of a keyed table. Keys must be non-null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: list[str], how: str = "full"
) -> DataFrame:
    """Return the keys whose rows differ, with non-key columns in ``old`` and ``new`` structs.

    A struct is null if the key is missing from that version. ``how="right"`` compares only the
    keys present in ``new_df``.
    """
    value_struct = struct(*(name for name in new_df.columns if name not in key_cols))
    return (
        old_df.select(*key_cols, value_struct.alias("old"))
        .join(new_df.select(*key_cols, value_struct.alias("new")), key_cols, how)
        .filter("NOT old <=> new")
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing all rows with a matching key."""
    return (
        target_df.join(updates_df, key_cols, "left_anti")
        .unionByName(updates_df)
        .select(*target_df.columns)
    )
