"""Link prediction: which recommended user pairs will start messaging each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from roamlake.functions.columns import row_count
from roamlake.models.classifier import predict_probability, train_classifier
from roamlake.operators.events import dated_subscription_positions
from roamlake.operators.joins import join_both_users
from roamlake.operators.overlap import with_shared_count
from roamlake.social.contacts import PAIR_KEY, symmetrize_pairs, first_message_dates
from roamlake.social.matching import MAX_DISTANCE_KM, channel_matches
from roamlake.sources.scratch import materialize

FEATURES = {
    "common_contacts": "ln(1 + common_contacts)",
    "fewer_contacts": "ln(1 + least(contacts_left, contacts_right))",
    "more_contacts": "ln(1 + greatest(contacts_left, contacts_right))",
}


def predict_new_contacts(
    events: DataFrame,
    cutoff: dt.date,
    model_path: str,
    horizon_days: int = 27,
    max_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Predict how likely each pair recommended at ``cutoff`` is to message within the horizon.

    The model is trained on the pairs that were recommended one horizon earlier.
    """
    history = events.filter(col("date") < cutoff)
    positions = materialize(dated_subscription_positions(history))
    contacts = materialize(
        first_message_dates(history).filter("user_left != user_right")
    )
    matched_pairs = materialize(
        channel_matches(positions, positions, max_km)
        .groupBy(*PAIR_KEY)
        .agg(expr("min(greatest(date_left, date_right)) AS matched_on"))
        .join(contacts, PAIR_KEY, "left")
        .withColumn("outcome", isnotnull("first_date"))
    )
    examples = _get_recommendations_as_of(
        matched_pairs, contacts, cutoff - dt.timedelta(horizon_days)
    )
    train_classifier(examples, FEATURES, model_path)
    score = predict_probability(events.sparkSession, FEATURES, model_path).alias(
        "score"
    )
    return _get_recommendations_as_of(matched_pairs, contacts, cutoff).select(
        *PAIR_KEY, score
    )


def _get_recommendations_as_of(
    matched_pairs: DataFrame, contacts: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return the recommended pairs and their contact counts at the start of ``as_of``."""
    is_existing_contact = (col("first_date") < as_of).eqNullSafe(True)
    contact_edges = symmetrize_pairs(
        contacts.filter(is_existing_contact).select(*PAIR_KEY), "owner", "item"
    )
    degrees = contact_edges.groupBy("owner").agg(row_count("contacts"))
    pairs = matched_pairs.filter((col("matched_on") < as_of) & ~is_existing_contact)
    pairs = join_both_users(
        with_shared_count(pairs, contact_edges, "common_contacts"), degrees, "left"
    )
    return pairs.fillna(0, ["contacts_left", "contacts_right"])
