"""The contact graph derived from direct messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roamlake.functions.geo import is_valid_position
from roamlake.functions.payload import payload_fields
from roamlake.operators.overlap import overlapping_pairs
from roamlake.sources.scratch import materialize

PAIR_KEY = ["user_left", "user_right"]


def canonical_pair(first_id: str, second_id: str) -> list[Column]:
    """Return the lower of two ids as ``user_left`` and the higher as ``user_right``."""
    id_exprs = f"{first_id}, {second_id}"
    return [
        expr(f"least({id_exprs}) AS user_left"),
        expr(f"greatest({id_exprs}) AS user_right"),
    ]


def direct_messages(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``sender_id`` and ``recipient_id`` of messages with both, regardless of position or time."""
    return events.filter(
        "event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL"
    ).select(*payload_fields("sender_id", "recipient_id"), *extra_columns)


def conversations(events: DataFrame) -> DataFrame:
    """Aggregate direct messages to one row per user pair; ``user_left`` is the lower numeric id.

    ``mutual`` is true if both users sent a message, and ``located`` if any has a valid position.
    """
    return (
        direct_messages(
            events, "date", is_valid_position().eqNullSafe(True).alias("located")
        )
        .groupBy(*canonical_pair("sender_id", "recipient_id"))
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr(
                "any(sender_id <= recipient_id) AND any(sender_id >= recipient_id) AS mutual"
            ),
            expr("any(located) AS located"),
        )
    )


def first_message_dates(events: DataFrame) -> DataFrame:
    """Return the date of each pair's first message as ``first_date``.

    Ids are cast to strings and ordered lexicographically to match the subscriber pair join key.
    """
    return (
        direct_messages(events, "date")
        .groupBy(*canonical_pair("sender_id", "recipient_id"))
        .agg(expr("min(date) AS first_date"))
        .select(
            *canonical_pair("string(user_left)", "string(user_right)"), "first_date"
        )
    )


def symmetrize_pairs(
    pairs: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Emit each pair in both directions, keeping its other columns. Self-pairs are emitted once."""
    directions = (
        f"struct(user_left AS {source_column}, user_right AS {target_column}),"
        f" struct(user_right AS {source_column}, user_left AS {target_column})"
    )
    return pairs.selectExpr(
        f"inline(slice(array({directions}), 1, if(user_left = user_right, 1, 2)))",
        *(name for name in pairs.columns if name not in PAIR_KEY),
    )


def contact_pairs(events: DataFrame) -> DataFrame:
    """Return the symmetric edge list of users with at least one message between them."""
    return symmetrize_pairs(conversations(events), "user_id", "contact_id")


def mutual_contacts(events: DataFrame) -> DataFrame:
    """Return reciprocal (``user_id``, ``contact_id``) pairs in both directions, without self-pairs."""
    pairs = (
        conversations(events)
        .filter("mutual AND user_left != user_right")
        .select(*PAIR_KEY)
    )
    return symmetrize_pairs(pairs, "user_id", "contact_id")


def uncontacted_pairs(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the subscriber pairs that have no message between them in either direction."""
    return pairs.join(first_message_dates(events), PAIR_KEY, "left_anti")


def mutual_contact_suggestions(events: DataFrame, min_common: int = 2) -> DataFrame:
    """Return uncontacted user pairs that share at least ``min_common`` mutual contacts.

    ``score`` is the Adamic-Adar index, which gives more weight to low-degree common contacts.
    """
    contacts = materialize(mutual_contacts(events).toDF("owner", "item"))
    score = expr("sum(1 / ln(popularity)) AS score")
    return (
        overlapping_pairs(contacts, min_common, score)
        .select("owner_left", "owner_right", "shared", "score")
        .toDF(*PAIR_KEY, "common_contacts", "score")
        .join(conversations(events), PAIR_KEY, "left_anti")
    )
