"""Connected components, community detection and home city inference on the contact graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roamlake.functions.columns import row_count
from roamlake.graph.adjacency import Adjacency, adjacency, majority_vote
from roamlake.mobility.track import (
    HOME_AFTER_DAYS,
    city_track,
    city_visits,
    get_home_zones,
)
from roamlake.operators.components import connected_components
from roamlake.operators.joins import skew_join
from roamlake.operators.zoning import ZoneIndex
from roamlake.social.contacts import PAIR_KEY, conversations, mutual_contacts
from roamlake.sources.scratch import materialize, materialize_and_measure


def contact_components(events: DataFrame) -> DataFrame:
    """Find each user's connected component in the message graph, labelled by its lowest user id."""
    components = connected_components(conversations(events).select(*PAIR_KEY))
    return components.withColumnRenamed("node", "user_id")


def contact_communities(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by synchronous label propagation over mutual contacts.

    Each user starts with their own id as the label, then repeatedly takes the most frequent label
    among themselves and their contacts. ``inside_contacts`` counts contacts in the same community.
    """
    with adjacency(mutual_contacts(events)) as contacts:
        labels = contacts.rows.selectExpr(
            "user_id", "user_id AS community_id"
        ).distinct()
        for _ in range(iterations):
            votes = _get_contact_votes(contacts, labels, "community_id").union(labels)
            labels = materialize(majority_vote(votes, "community_id").drop("votes"))
        contact_labels = _get_contact_votes(contacts, labels, "community_id")
        label_counts = materialize(
            contact_labels.groupBy(*contact_labels.columns).agg(
                row_count("inside_contacts")
            )
        )
    sizes = labels.groupBy("community_id").agg(row_count("community_size"))
    return (
        skew_join(labels, sizes, "community_id")
        .join(label_counts, ["user_id", "community_id"], "left")
        .fillna(0, ["inside_contacts"])
    )


def infer_home_city(
    events: DataFrame, zones: ZoneIndex, home_after_days: int = HOME_AFTER_DAYS
) -> DataFrame:
    """Propagate known home cities over mutual contacts until a round labels no new users.

    A user gets the most frequent city among contacts labelled in earlier rounds. Once assigned,
    a city never changes.
    """
    known_homes = get_home_zones(
        city_visits(city_track(events, zones)), home_after_days
    )
    with adjacency(mutual_contacts(events)) as contacts:
        return _propagate_home_labels(contacts, known_homes)


def _get_contact_votes(
    contacts: Adjacency, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return one row per ``user_id`` and labelled contact, holding that contact's label."""
    return contacts.join(labels).selectExpr("explode(targets) AS user_id", label_col)


def _propagate_home_labels(contacts: Adjacency, known_homes: DataFrame) -> DataFrame:
    frontier = known_homes.selectExpr(
        "user_id", "home_zone AS zone_id", "bigint(NULL) AS votes"
    )
    frontiers: list[DataFrame] = []
    while True:
        with_round = frontier.withColumn("found_in_round", lit(len(frontiers)))
        new_labels, num_new_labels = materialize_and_measure(with_round, "count(*)")
        frontiers.append(
            new_labels.select("user_id", "zone_id", "found_in_round", "votes")
        )
        if not num_new_labels:
            return reduce(DataFrame.union, frontiers)
        votes = _get_contact_votes(contacts, new_labels, "zone_id")
        # The graph is undirected, so any already labelled neighbour is in the last two frontiers.
        visited = reduce(DataFrame.union, frontiers[-2:])
        frontier = majority_vote(votes, "zone_id").join(visited, "user_id", "left_anti")
