"""Near-duplicate text detection with SimHash.

Texts are split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
space-joined words is hashed with XXH64, and a fingerprint bit is set if it is set in more than half
of the hashes. A shorter text forms a single shingle. Null texts and texts without words get
fingerprint zero and are clustered like any other. Fingerprints are deduplicated before indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from roamlake.llm import ragged
from roamlake.llm.frames import column, select_id_and_text
from roamlake.llm.gray_index import PAGE_SIZE, find_hamming_edges
from roamlake.operators.components import connected_components
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import first_per_group
from roamlake.sources.scratch import materialize

HASH_SEED = 42
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BLOCK_BYTES = 1 << 19


def cluster_by_simhash(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its cluster's smallest id).

    Clusters are the connected components of fingerprints within Hamming distance ``max_bits``.
    Duplicate rows are preserved. Rows with a null id are clustered normally, and ``component_id``
    is null only if every id in the cluster is null. Other columns are ignored.
    """
    fingerprints_df, clusters_df = _build_fingerprint_clusters(
        docs, id_col, text_col, shingle_words, max_bits, page_size
    )
    return skew_join(fingerprints_df, clusters_df, "fingerprint").select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id per ``cluster_by_simhash`` cluster."""
    _, clusters_df = _build_fingerprint_clusters(
        docs, id_col, text_col, shingle_words, max_bits, page_size
    )
    # Cast both join keys to string so their types match and the join reuses the window's shuffle.
    canonical_keys_df = clusters_df.filter("first = keeper").selectExpr(
        "string(keeper) AS key"
    )
    join_key = _row_key(column(id_col), column(text_col).cast("string")).cast("string")
    keyed_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    # Rows with the same key have the same id and text, so break ties on the other columns.
    tiebreaker = struct(
        lit(0), *(col("row")[name] for name in docs.columns if name != text_col)
    )
    deduped_df = first_per_group(keyed_df, ["key"], [tiebreaker.cast("string")])
    # Canonical keys are unique. A semi join would be pushed below the window and shuffle texts twice.
    return deduped_df.join(canonical_keys_df, "key").select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, bounds = ragged.split_words(texts)
    words, word_counts = words.view(pa.binary()), np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    num_shingles = max(len(words) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(
        *(words[i : i + num_shingles] for i in range(shingle_words)), b" "
    )
    fingerprints = _bitwise_majority(
        _hash_shingles(shingles)[ragged.concat_ranges(bounds[:-1], shingle_counts)],
        ragged.lengths_to_bounds(shingle_counts),
    )
    is_short = (word_counts > 0) & (shingle_counts == 0)
    short_texts = ragged.to_lists(words, bounds).filter(is_short)
    fingerprints[is_short] = _hash_shingles(pc.binary_join(short_texts, b" "))
    return fingerprints.view(np.int64)


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(shingles))


def _bitwise_majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's majority bits, using eight packed byte counters per 255-hash window."""
    window_bounds, text_windows = ragged.split_into_windows(bounds, 255)
    packed_counts = [
        ragged.reduce_sequences(
            (hashes >> np.uint64(bit)) & _LOW_BIT_OF_EACH_BYTE, window_bounds
        )
        for bit in range(8)
    ]
    bit_counts = np.stack(
        [sums.view(np.uint8) for sums in packed_counts], axis=1
    ).reshape(-1, 64)
    is_set = (
        2 * ragged.reduce_sequences(bit_counts, text_windows, dtype=np.int64)
        > np.diff(bounds)[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view(np.uint64).ravel()


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build a key that sorts by id, nulls last, and disambiguates null or duplicate ids by text."""
    return struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
        xxhash64(text).alias("content"),
    )


def _build_fingerprint_clusters(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_bits: int,
    page_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and a fingerprint-to-cluster mapping.

    The mapping holds the smallest key of each fingerprint (``first``) and its cluster (``keeper``).
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in ragged.split_batches(batches, block_bytes=_BLOCK_BYTES):
            fingerprints = compute_fingerprints(block["text"], shingle_words)
            yield pa.record_batch({"key": block["key"], "fingerprint": fingerprints})

    texts_df, _ = select_id_and_text(docs, id_col, text_col)
    keyed_df = texts_df.select(_row_key(col("id"), col("text")).alias("key"), "text")
    schema = StructType([keyed_df.schema["key"]]).add("fingerprint", "long")
    fingerprints_df = materialize(keyed_df.mapInArrow(fingerprint_batches, schema))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_bits, page_size)
    )
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    min_keys_df = members_df.groupBy("component_id").agg(F.min("first").alias("keeper"))
    canonical_keys_df = skew_join(members_df, min_keys_df, "component_id").select(
        "fingerprint", "keeper"
    )
    clusters_df = distinct_df.join(canonical_keys_df, "fingerprint", "left")
    return fingerprints_df, clusters_df.withColumn(
        "keeper", coalesce("keeper", "first")
    )
