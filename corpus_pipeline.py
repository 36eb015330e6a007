"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the previous stage's output. All stages but the last preserve the input columns, including extra
ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from roamlake.llm.language_id import UNDETERMINED, train_language_identifier
from roamlake.llm.packing import pack_documents
from roamlake.llm.queries import (
    PACKING_TOKENIZER,
    held_out,
    load_table,
    build_piece_manifest,
    vocabulary_path,
)
from roamlake.llm.secret_scan import SecretLedger
from roamlake.llm.simhash import drop_near_duplicates
from roamlake.llm.toxicity import train_toxicity_model
from roamlake.sources.scratch import materialize, new_scratch_path

TOXIC_SCORE = 0.5
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated
    as empty.
    """
    model = train_toxicity_model(
        docs, load_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return docs.filter(model.assess(col("text"))["score"] < TOXIC_SCORE)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language prediction.

    The identifier is trained on ``lang``, which is nullable and is not modified. If there are no
    usable training labels, only documents without letters are dropped.
    """
    identifier = train_language_identifier(docs.filter(~held_out()))
    if not identifier.automata:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = identifier.identify(col("text"))
    return docs.filter(
        (prediction["lang"] != UNDETERMINED)
        & (prediction["score"] >= MIN_LANGUAGE_SCORE)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's lowest id. Texts with no words are one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = SecretLedger(spark, new_scratch_path(spark, "ledger")).redact(docs)
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents (one per row) into 1024-token sequences and return the pieces with ids."""
    return build_piece_manifest(
        pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = load_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
