"""Pack documents into training sequences in Hilbert curve order.

Each document's bag of token ids is hashed to a low-dimensional vector whose direction determines
its Hilbert key, so similar documents get nearby keys. Documents are range-partitioned and sorted by
key, concatenated, and split into sequences. Only the last sequence can be partially filled.

Token ids are stored as binary values of little-endian unsigned integers: 16 bits each if the
vocabulary fits, otherwise 32.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from roamlake.llm import ragged
from roamlake.llm.frames import select_id_and_text, cache_per_worker
from roamlake.llm.token_ids import TokenEncoder
from roamlake.sources.scratch import materialize, new_scratch_path

CURVE_DIMENSIONS = 5
CURVE_BITS = 12
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Packing:
    """Packed documents. ``pieces`` has one row for each part of a document within one sequence.

    Its columns are the document id, ``start`` (token offset in the document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``curve_key``.
    """

    pieces: DataFrame
    dtype: np.dtype
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

        ``offsets`` holds the start of each piece. Token ids are padded to the sequence length,
        unless the token count is a power of two.
        """
        padding = np.array(pad_id, self.dtype).tobytes().hex()
        return (
            self.pieces.groupBy("sequence_id")
            .agg(
                F.sum("length").alias("n_tokens"),
                expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
            )
            .selectExpr(
                "sequence_id",
                "n_tokens",
                "parts.offset AS offsets",
                "rpad(aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)),"
                f" int(if(bit_count(n_tokens) = 1, n_tokens, {self.sequence_length}))"
                f" * {self.dtype.itemsize}, X'{padding}') AS ids",
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = 1024,
    eos_id: int = 0,
) -> Packing:
    """Tokenize each document, append ``eos_id``, and pack every token into exactly one piece.

    Null text is treated as empty and yields only the EOS token. Each row is a separate document,
    even if its id is null or duplicated. Rows with equal curve keys are ordered by ascending id and
    can span partitions. Other columns are ignored. Only the driver needs the tokenizer file.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = TokenEncoder(tokenizer_json).dtype
    encoded = _tokenize_documents(
        *select_id_and_text(docs, id_col, text_col), tokenizer_json, eos_id
    )
    # Reference ids here so that Spark reads the column once per document, not once per piece.
    last_position = f"position + length(ids) div {dtype.itemsize} - 1"
    sequence_ids = f"sequence(position div {sequence_length}, ({last_position}) div {sequence_length})"
    sequence_start = f"sequence_id * {sequence_length}"
    pieces = (
        encoded.join(_compute_token_offsets(encoded), "row")
        .withColumn("sequence_id", explode(expr(sequence_ids)))
        .withColumn("start", expr(f"greatest({sequence_start} - position, 0)"))
        .withColumn(
            "end",
            expr(f"least({sequence_start} + {sequence_length} - position, doc_tokens)"),
        )
        .select(
            col("id").alias(id_col),
            "start",
            expr("end - start AS length"),
            expr(
                f"substring(ids, int(start * {dtype.itemsize} + 1),"
                f" int((end - start) * {dtype.itemsize})) AS ids"
            ),
            "doc_tokens",
            "sequence_id",
            expr(f"position + start - {sequence_start} AS offset"),
            "curve_key",
        )
    )
    return Packing(pieces, dtype, sequence_length)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _tokenize_documents(
    texts: DataFrame, id_type: str, tokenizer_json: str, eos_id: int
) -> DataFrame:
    """Materialize each document's token ids and curve key, with a unique ``row`` id."""
    get_encoder = cache_per_worker(
        texts.sparkSession, lambda: TokenEncoder(tokenizer_json)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ragged.split_batches(batches, block_bytes=_BLOCK_BYTES):
            encoder = get_encoder()
            ids, bounds = encoder.encode(block["text"])
            keys = _curve_keys(ids, bounds, encoder.size)
            ids = np.insert(ids, bounds[1:], eos_id)
            bounds = bounds + np.arange(len(bounds))
            columns = [
                block["id"],
                keys,
                np.diff(bounds),
                ragged.to_binary(ids, bounds),
            ]
            yield pa.record_batch(columns, ["id", "curve_key", "doc_tokens", "ids"])

    schema = f"id {id_type}, curve_key LONG, doc_tokens LONG, ids BINARY"
    encoded = texts.mapInArrow(encode, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    path = new_scratch_path(texts.sparkSession, "token-ids")
    # Packed token ids have little repetition, so only a codec with entropy coding compresses them.
    encoded.write.parquet(path, compression="zstd")
    return texts.sparkSession.read.schema(encoded.schema).parquet(path)


def _curve_keys(
    ids: np.ndarray, bounds: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its token ids.

    Each token id maps to a sign per dimension. Higher ids are rarer tokens and get larger weights.
    """
    signs = np.random.default_rng(0).choice(
        [-1, 1], (CURVE_DIMENSIONS, vocabulary_size)
    )
    projection = (signs * np.log2(2 + np.arange(vocabulary_size))).astype(np.int8)
    indices = ids.astype(np.intp)
    sums = [
        ragged.reduce_sequences(axis.take(indices), bounds, dtype=np.int64)
        for axis in projection
    ]
    points = np.column_stack(sums)
    directions = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    return hilbert_keys(
        np.rint((directions + 1) / 2 * ((1 << CURVE_BITS) - 1)), CURVE_BITS
    )


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Compute the global token offset of each ``row`` in curve order.

    Only one total per range partition is collected to the driver.
    """
    sort_cols = ["curve_key", "id", "doc_tokens", "row"]
    partitioned = materialize(
        encoded.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .withColumn("part", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("part").sum("doc_tokens").collect())
    starts = accumulate(
        (totals.get(part, 0) for part in range(max(totals, default=0))), initial=0
    )
    partition_offset = expr(
        f"array({', '.join(f'{start}L' for start in starts)})[part]"
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("part").orderBy(*sort_cols)
    )
    position = partition_offset + running_total - col("doc_tokens")
    return partitioned.select("row", position.alias("position"))
