"""Audit a release of the three marts against the lake before publishing it.

Accepted releases are stored in numbered directories. A marker file, written last, makes a release
live atomically, so readers that use ``get_live_release_path`` see all three of its marts or none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.marts.users import USER_KEY
from roamlake.marts.zones import ZONE_KEY
from roamlake.operators.events import (
    distinct_activity,
    user_positions,
    with_calendar_periods,
)
from roamlake.plans.publish import MART_FIELDS
from roamlake.social.contacts import PAIR_KEY, first_message_dates, canonical_pair
from roamlake.sources import files
from roamlake.sources.events import read_events
from roamlake.sources.publishing import write_mart

AUDIT_RULES = ("repeated_key", "missing_sender", "wrong_total", "in_contact")
_MART_KEYS = {"user_mart": USER_KEY, "zone_mart": ZONE_KEY, "friend_mart": PAIR_KEY}


def publish_audited_marts(
    spark: SparkSession, lake_path: str, release_dir: str, published_dir: str
) -> DataFrame:
    """Publish the marts in ``release_dir`` only if they pass the audit.

    Failing keys are written to ``<release_dir>/findings``. Returns the number of ``violations``
    per ``rule`` and whether the release was ``accepted``.
    """
    files.require_disjoint_paths(spark, lake_path, release_dir, published_dir)
    marts = {name: spark.read.parquet(f"{release_dir}/{name}") for name in _MART_KEYS}
    findings_path = f"{release_dir}/findings"
    write_mart(
        audit_marts(marts, read_events(spark, lake_path, MART_FIELDS)), findings_path
    )
    violations = dict(
        spark.read.parquet(findings_path).groupBy("rule").sum("violations").collect()
    )
    if not violations:
        live_dir = get_live_release_path(spark, published_dir)
        target_dir = f"{published_dir}/{int(live_dir.rpartition('/')[2]) + 1 if live_dir else 1:08d}"
        for name, mart in marts.items():
            mart.write.parquet(f"{target_dir}/{name}", mode="overwrite")
        files.mark(spark, f"{target_dir}/_ACCEPTED")
    audit_results = [
        (rule, violations.get(rule, 0), not violations) for rule in AUDIT_RULES
    ]
    return spark.createDataFrame(
        audit_results, "rule STRING, violations BIGINT, accepted BOOLEAN"
    )


def get_live_release_path(spark: SparkSession, published_dir: str) -> str | None:
    """Return the directory of the latest accepted release, or ``None`` if there is none."""
    markers = files.glob_paths(spark, f"{published_dir}/*/_ACCEPTED")
    return markers[-1].removesuffix("/_ACCEPTED") if markers else None


def audit_marts(marts: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """Return one row per failing ``key``, ``mart`` and ``rule``, with its ``violations`` count.

    Keys must be unique, every sender with a valid event must be in the user mart, monthly message
    totals must reconcile with the lake, and no recommended pair may have exchanged a message.
    """

    def build_findings(
        df: DataFrame, rule: str, mart: str, key: list[str], count_expr: str = "1L"
    ):
        audit_columns = (
            f"'{rule}' AS rule",
            f"'{mart}' AS mart",
            f"{count_expr} AS violations",
        )
        return df.selectExpr(
            f"to_json(struct({', '.join(key)})) AS key", *audit_columns
        )

    missing_senders = user_positions(events).select("user_id").distinct()
    missing_senders = missing_senders.join(marts["user_mart"], "user_id", "left_anti")
    mart_counts = (
        marts["zone_mart"]
        .groupBy("month", "zone_id")
        .agg(F.max("month_message").alias("n"))
    )
    messages = with_calendar_periods(
        distinct_activity(events.filter("event_type = 'message'"))
    )
    deltas = mart_counts.select("month", "n").union(messages.selectExpr("month", "-1L"))
    mismatches = (
        deltas.groupBy("month").agg(F.sum("n").alias("balance")).filter("balance != 0")
    )
    recommended_pairs = (
        marts["friend_mart"].select(*canonical_pair(*PAIR_KEY)).distinct()
    )
    contacted_pairs = recommended_pairs.join(
        first_message_dates(events), PAIR_KEY, "left_semi"
    )
    findings = [
        build_findings(missing_senders, "missing_sender", "user_mart", USER_KEY),
        build_findings(mismatches, "wrong_total", "zone_mart", ["month"]),
        build_findings(contacted_pairs, "in_contact", "friend_mart", PAIR_KEY),
    ]
    for name, key in _MART_KEYS.items():
        duplicate_keys = marts[name].groupBy(*key).count().filter("count > 1")
        findings.append(
            build_findings(duplicate_keys, "repeated_key", name, key, "count - 1")
        )
    return reduce(DataFrame.union, findings)
