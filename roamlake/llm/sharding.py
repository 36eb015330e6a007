"""Size-bounded sharding with extendible hashing, using only Spark SQL functions.

A bucket holds the rows whose hash starts with its prefix, and is split on the next bit only if it
exceeds the byte limit. Shards are named ``h`` followed by the binary prefix. As the corpus grows,
shards within the limit keep their names and rows, and the others split in place.

The directory maps a fixed number of leading hash bits to a bucket. Slots that need more bits are
covered by an additional directory page, so one deep bucket does not double the whole directory.
Pages are Spark tables computed from hashes and sizes only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from roamlake.llm.frames import column
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import with_rank
from roamlake.sources.scratch import materialize, materialize_and_measure

KEY_BITS = 40
TEXT_BITS = 22
HASH_BITS = KEY_BITS + TEXT_BITS
PAGE_BITS = 8
MAX_BROADCAST_SLOTS = 1 << 20


@dataclass(frozen=True)
class _DirectoryPage:
    """Maps each ``slot`` (``bits``-bit hash prefix) to a ``bucket``; null if on a deeper page."""

    bits: int
    slots: DataFrame
    size: int
    deeper: int
    overflowing: int

    def find(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``hash``."""
        slots_df = (
            broadcast(self.slots) if self.size <= MAX_BROADCAST_SLOTS else self.slots
        )
        keyed_df = df.withColumn("slot", shiftright("hash", HASH_BITS - self.bits))
        return keyed_df.join(slots_df, "slot", "left").drop("slot")


def assign_shards(
    docs: DataFrame,
    max_bytes: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_col: str = "shard",
) -> DataFrame:
    """Assign each row to a shard holding at most ``max_bytes`` of UTF-8 text.

    The only exception is a single text over the limit, which is kept whole in its own shard. Null
    text counts as zero bytes. The hash consists of key bits followed by text bits, so rows with the
    same key (including null) are co-located unless they exceed the limit. Rows with the same key
    and text spill into overflow shards, suffixed with ``-`` and a number. An existing ``shard_col``
    is replaced and all other columns are kept. ``docs`` is read twice and must be deterministic.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    text = column(text_col).cast("string")
    key_bits = shiftrightunsigned(xxhash64(column(key_col)), 64 - KEY_BITS)
    text_bits = shiftrightunsigned(xxhash64(text), 64 - TEXT_BITS)
    hashed_df = docs.select(
        struct("*").alias("row"),
        shiftleft(key_bits, TEXT_BITS).bitwiseOR(text_bits).alias("hash"),
        coalesce(octet_length(text), lit(0)).alias("bytes"),
    )
    pages = _build_hash_directory(hashed_df.drop("row"), max_bytes)
    hashed_df = hashed_df.withColumn("home", lit(None))
    for page in pages:
        hashed_df = (
            page.find(hashed_df)
            .withColumn("home", coalesce("home", "bucket"))
            .drop("bucket")
        )
    shard_name_sql = (
        "concat('h', substring(bin(shiftleft(1L, home.depth) | home.prefix), 2))"
    )
    sharded_df = hashed_df.withColumn("name", expr(shard_name_sql))
    if any(page.overflowing for page in pages):
        overflow_df = _assign_overflow_shards(
            sharded_df.filter("home.overflows"), max_bytes
        )
        sharded_df = (
            sharded_df.filter("NOT home.overflows")
            .select("row", "name")
            .union(overflow_df)
        )
    row_with_shard = col("row").withField(f"`{shard_col}`", col("name"))
    return sharded_df.select(row_with_shard.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_col: str = "shard",
) -> DataFrame:
    """Write one single-file Parquet partition per shard to a new ``path`` and read them back."""
    sharded_df = assign_shards(docs, max_bytes, key_col, text_col, shard_col)
    sharded_df.repartition(column(shard_col)).write.partitionBy(shard_col).parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _build_hash_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    """Build directory pages. The first has a few slots per expected shard and often suffices."""
    sizes, total_bytes = materialize_and_measure(sizes, "sum(bytes)")
    bits = min(((total_bytes or 0) // max_bytes).bit_length() + 1, HASH_BITS)
    pages = [_page(sizes, 0, bits, max_bytes)]
    while (last_page := pages[-1]).deeper:
        sizes = materialize(
            last_page.find(sizes).filter("bucket IS NULL").drop("bucket")
        )
        # The common hash prefix cannot split the remaining rows, so extend the page past it.
        (hash_xor,) = sizes.selectExpr("min(hash) ^ max(hash)").first()
        bits = min(
            max(last_page.bits, HASH_BITS - hash_xor.bit_length()) + PAGE_BITS,
            HASH_BITS,
        )
        pages.append(_page(sizes, last_page.bits + 1, bits, max_bytes))
    return pages


def _page(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> _DirectoryPage:
    """Build a page mapping each slot to its shortest prefix that fits or cannot be split."""
    agg_exprs = [
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.max("largest").alias("largest"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    prefixes_df = (
        sizes.selectExpr(
            "bytes", "1 AS rows", "bytes AS largest", "hash AS low", "hash AS high"
        )
        .groupBy(shiftright("low", HASH_BITS - bits).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("depth", expr(f"explode(sequence({min_depth}, {bits}))"))
        .withColumn("prefix", expr(f"shiftright(slot, {bits} - depth)"))
    )
    overflow_sql = f"bytes > {max_bytes} AND rows > 1 AS overflows"
    buckets_df = (
        prefixes_df.groupBy("depth", "prefix")
        .agg(*agg_exprs)
        .filter(f"bytes <= {max_bytes} OR low = high")
        .selectExpr(
            "depth",
            "prefix",
            f"struct(depth, prefix, largest, {overflow_sql}) AS bucket",
        )
    )
    slots_df = materialize(
        skew_join(
            prefixes_df.select("slot", "depth", "prefix"),
            buckets_df,
            ["depth", "prefix"],
            "left",
        )
        .groupBy("slot")
        .agg(F.min("bucket").alias("bucket"))
    )
    counts_df = slots_df.selectExpr(
        "count(*)", "count_if(bucket IS NULL)", "count_if(bucket.overflows)"
    )
    return _DirectoryPage(bits, slots_df, *counts_df.first())


def _assign_overflow_shards(overflow_df: DataFrame, max_bytes: int) -> DataFrame:
    """Spread each unsplittable bucket over sequential shards using distributed row numbering."""
    with_id_df = materialize(
        overflow_df.withColumn("copy", monotonically_increasing_id())
    )
    ranked_df = with_rank(with_id_df.select("hash", "copy"), ["hash", "copy"])
    min_ranks_df = ranked_df.groupBy("hash").agg(F.min("rank").alias("first"))
    row_numbers_df = skew_join(ranked_df, min_ranks_df, "hash").selectExpr(
        "copy", "rank - first AS number"
    )
    suffix_sql = f"number div greatest(1, {max_bytes} div home.largest)"
    return with_id_df.join(row_numbers_df, "copy").selectExpr(
        "row", f"concat(name, '-', {suffix_sql}) AS name"
    )
