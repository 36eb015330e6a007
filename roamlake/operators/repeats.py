"""Duplicate candidate detection, so that unique rows can skip the deduplication shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from roamlake.functions.columns import row_count
from roamlake.sources.scratch import materialize_and_measure

MAX_BROADCAST_HASHES = 2_000_000

_HASH_COLUMN = "_key_hash"
# Positions of the three bits that a hash sets in its 64-bit Bloom filter word.
_BLOOM_BIT_POSITIONS = [
    f"int(shiftright({_HASH_COLUMN}, {shift}) & 63)" for shift in (58, 52, 46)
]


def split_duplicate_candidates(
    df: DataFrame, *key: Column | str, earlier: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to be unique and duplicate candidates.

    A row is unique if its ``key`` occurs once in ``df`` and never in ``earlier``. Only a 64-bit
    hash of each key is shuffled. Duplicate hashes are broadcast directly, or as a Bloom filter if
    there are too many. Candidates can include false positives, so the caller must compare them
    exactly.

    Each result rescans ``df``. That is not worthwhile for a large table in which most keys are
    duplicated, so in that case all rows are returned as candidates.
    """
    key_hash = xxhash64(*key)
    hashes_df = df.select(key_hash.alias(_HASH_COLUMN), lit(True).alias("is_new"))
    if earlier is not None:
        hashes_df = hashes_df.union(earlier.select(key_hash, lit(False)))
    flagged_df = hashes_df.groupBy(_HASH_COLUMN).agg(
        expr("count(*) > 1 AND any(is_new) AS repeats")
    )
    observation = Observation()
    flagged_df = flagged_df.observe(observation, row_count("keys"))
    duplicates_df, num_duplicates = materialize_and_measure(
        flagged_df.filter("repeats").select(_HASH_COLUMN), "count(*)"
    )
    if num_duplicates <= MAX_BROADCAST_HASHES:
        lookup_df, join_condition = duplicates_df, _HASH_COLUMN
    elif num_duplicates <= observation.get["keys"] / 2:
        lookup_df, join_condition = _build_bloom_filter(duplicates_df)
    else:
        return df.limit(0), df
    with_hash_df, lookup_df = df.withColumn(_HASH_COLUMN, key_hash), broadcast(
        lookup_df
    )
    unique_df, candidates_df = (
        with_hash_df.join(lookup_df, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop(_HASH_COLUMN), candidates_df.drop(_HASH_COLUMN)


def _build_bloom_filter(hashes_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter and a join condition that tests membership in it.

    The filter has at most ``MAX_BROADCAST_HASHES`` words. Its false positive rate is about 1 in 500
    at two hashes per word, and 1 in 15 at ten.
    """
    word_index = f"pmod({_HASH_COLUMN}, {MAX_BROADCAST_HASHES})"
    bitmask = " | ".join(
        f"shiftleft(1L, {position})" for position in _BLOOM_BIT_POSITIONS
    )
    bloom_df = hashes_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    all_bits_set = " AND ".join(
        f"getbit(_bits, {position}) = 1" for position in _BLOOM_BIT_POSITIONS
    )
    return bloom_df, expr(f"_word = {word_index} AND {all_bits_set}")
