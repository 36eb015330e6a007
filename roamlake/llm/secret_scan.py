"""Incremental secret scanning of content-addressed blobs, using only Spark SQL functions.

Each document version is identified by the SHA-256 of its text. A ledger records which rule versions
each blob has been scanned with and their findings, never the text itself. A scan processes only the
(blob, rule version) pairs missing from the ledger, so duplicates, unchanged versions and unchanged
rules cost only a hash. Findings are then joined back to every path that references the blob.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    expr,
    flatten,
    floor,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from roamlake.llm.frames import column
from roamlake.operators.joins import skew_join
from roamlake.sources import files
from roamlake.sources.scratch import materialize, materialize_and_measure

_CHUNK_CHARS = 256
_LEDGER_SCHEMA = (
    "blob BINARY, rule_versions ARRAY<STRING>,"
    " spans ARRAY<STRUCT<rule_version: STRING, start: BIGINT, end: BIGINT>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    A match is dropped if its capture ``group`` is shorter than ``min_length``; otherwise the whole
    match is the finding. The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule's fields. Any edit changes it, so all blobs are rescanned with the rule."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)


class SecretLedger:
    """An append-only scan ledger in the Parquet directory ``path``, created on first use.

    Each ledger row is self-contained, so an interrupted scan can safely be rerun.
    Null text is treated as empty. Keys may be null or duplicated: each input row produces one
    output row. Only the key and text columns are inspected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("A ledger needs at least one rule")
        self._spark = spark
        self._path = path
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = array(*(lit(rule.version) for rule in self._rules))
        files.make_folder(spark, path)
        self.pairs_scanned = 0

    def scan(
        self, docs: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ``keys``, such as path and revision, and its ``findings``.

        A finding has ``kind``, ``start`` and ``end``. Offsets are in code points, end exclusive.
        Findings are sorted by start and then by rule order.
        """
        hashed = self._record(docs, keys, text_col)
        joined = skew_join(hashed, self._findings(), "blob", "left")
        return joined.select("key.*", coalesce("findings", array()).alias("findings"))

    def redact(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_col: str = "text",
        marker: str = "[SECRET]",
    ) -> DataFrame:
        """Return the input rows with findings replaced by ``marker``, merging overlapping ones."""
        self._record(docs, keys, text_col)
        hashed = docs.select(struct("*").alias("row"), _content_hash(text_col))
        joined = skew_join(hashed, materialize(self._findings()), "blob", "left")
        fields = {name: col("row")[name] for name in docs.columns}
        fields[text_col] = _redact_spans(fields[text_col], col("findings"), marker)
        return joined.select(*(value.alias(name) for name, value in fields.items()))

    def _entries(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)

    def _record(self, docs: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
        """Scan pending blobs, append them to the ledger, and return each row's ``key`` and ``blob``.

        One representative row (``holder``) supplies the text of each pending blob. Adding it to the
        join key spreads duplicate blobs across tasks, and the text is not shuffled at all when few
        blobs are pending.
        """
        key = struct(*map(column, keys))
        hashed = materialize(docs.select(key.alias("key"), _content_hash(text_col)))
        blobs = hashed.groupBy("blob").agg(F.min(xxhash64("key")).alias("holder"))
        scanned = (
            self._entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        missing_versions = array_except(self._versions, coalesce("seen", array()))
        pending, num_pairs = materialize_and_measure(
            blobs.join(scanned, "blob", "left")
            .select("blob", "holder", missing_versions.alias("rule_versions"))
            .filter("size(rule_versions) > 0"),
            "sum(size(rule_versions))",
        )
        if num_pairs:
            texts = docs.select(
                _content_hash(text_col),
                xxhash64(key).alias("holder"),
                _text_or_empty(text_col).alias("text"),
            )
            entries = _scan_blobs(texts.join(pending, ["blob", "holder"]), self._rules)
            entries.write.mode("append").parquet(self._path)
            self.pairs_scanned += num_pairs
        return hashed

    def _findings(self) -> DataFrame:
        """Return the ``findings`` of the configured rules for each ``blob`` that has any."""
        kinds = array(*(lit(rule.kind) for rule in self._rules))
        findings = transform(
            sort_array(collect_set(struct("start", "rule", "end"))),
            lambda span: struct(
                element_at(kinds, span["rule"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return (
            self._entries()
            .select("blob", inline("spans"))
            .withColumn(
                "rule", array_position(self._versions, col("rule_version")).cast("int")
            )
            .filter("rule > 0")
            .groupBy("blob")
            .agg(findings.alias("findings"))
        )


def _text_or_empty(text_col: str) -> Column:
    return coalesce(column(text_col).cast("string"), lit(""))


def _content_hash(text_col: str) -> Column:
    return unhex(sha2(_text_or_empty(text_col), 256)).alias("blob")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build a ledger entry for each blob by running the rules in its ``rule_versions``.

    Spark's regex extraction returns no offsets, so each match's end offset is the cumulative sum of
    match and gap lengths. This takes one pass regardless of the number of matches.
    """
    matches = {
        f"matches_{rule.version}": when(
            array_contains("rule_versions", rule.version),
            regexp_extract_all("text", lit(rule.pattern), 0),
        )
        for rule in rules
    }
    evaluated_matches = concat(
        *(_evaluate_matches(rule, col(name)) for rule, name in zip(rules, matches))
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    span = struct("rule_version", expr("end - length AS start"), "end")
    return (
        blobs.withColumns(matches)
        .select("blob", "rule_versions", inline_outer(evaluated_matches))
        .distinct()
        .repartition("blob")
        .withColumn("end", F.sum(expr("gap + length")).over(cumulative_window))
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("passes"), span)).alias("spans"))
    )


def _evaluate_matches(rule: SecretRule, matches: Column) -> Column:
    """Return each match's length, preceding gap length, and whether it passes ``min_length``."""
    parts = arrays_zip(
        matches.alias("match"),
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("tested"),
    )
    lengths = transform(
        parts,
        lambda part, index: struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["tested"]) >= rule.min_length).alias("passes"),
        ),
    )
    return when(size(matches) > 0, lengths).otherwise(array())


def _redact_spans(text: Column, findings: Column, marker: str) -> Column:
    """Join the segments of ``text`` outside any finding with ``marker``, in linear time.

    With finding starts and ends sorted independently, a segment runs from an end to the next start,
    unless that start is earlier. Indexing by code point requires a scan, so segments are extracted
    from short chunks.
    """
    starts = array_prepend(sort_array(findings["end"]), lit(0).cast("long"))
    ends = array_append(sort_array(findings["start"]), F.length(text).cast("long"))
    segments = F.filter(
        arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda s: s["start"] <= s["end"],
    )

    def join_segments(chunks: Column) -> Column:
        def extract_segment(segment: Column) -> Column:
            start = segment["start"]
            length = segment["end"] - segment["start"]
            first_chunk, num_chunks = (
                floor(chars / _CHUNK_CHARS).cast("int") for chars in (start, length)
            )
            enclosing_text = array_join(
                F.slice(chunks, first_chunk + 1, num_chunks + 2), ""
            )
            return substring(enclosing_text, start % _CHUNK_CHARS + 1, length)

        return array_join(transform(segments, extract_segment), marker)

    # Pass the chunks as a lambda argument so that Spark computes them once, not once per segment.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return when(
        findings.isNotNull(), transform(array(chunks), join_segments)[0]
    ).otherwise(text)
