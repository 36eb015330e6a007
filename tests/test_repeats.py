"""Test that deduplication compares only candidate duplicate rows."""

from __future__ import annotations

from unittest import mock

import pytest

from roamlake.marts import friends
from roamlake.operators import repeats
from tests.building import (
    SYDNEY,
    make_event_df,
    make_df,
    message,
    north_of,
    make_subscription,
    make_zone_index,
)
from tests.comparing import collect_sorted


@pytest.mark.parametrize(("limit", "expected"), [(3, [(0,)]), (2, [])])
def test_splits_duplicate_candidates_without_losing_rows(
    spark, monkeypatch, limit, expected
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_HASHES", limit)
    df = make_df(
        spark, enumerate(["a", "b", "b", "c", None, None]), "n INT, key STRING"
    )
    existing_df = make_df(spark, [("c",), ("d",), ("d",)], "key STRING")
    unique_df, candidates_df = repeats.split_duplicate_candidates(
        df, "key", earlier=existing_df
    )
    assert collect_sorted(unique_df, "n") == expected
    assert collect_sorted(unique_df.union(candidates_df)) == collect_sorted(df)


def test_only_duplicate_payloads_are_ranked_by_distance(spark):
    events = [message(5, to=6, message_id=n) for n in range(20)]
    events += [
        make_subscription(1, 1),
        make_subscription(2, 1),
        make_subscription(2, 1, at=north_of(SYDNEY, 0.5)),
    ]
    inputs = make_event_df(spark, events), make_zone_index(spark)
    with mock.patch.object(
        friends, "closest_per_key", wraps=friends.closest_per_key
    ) as ranking_spy:
        mart = friends.friend_mart(*inputs, distinct_pairs=False, one_per_payload=True)
    assert collect_sorted(mart, "user_left", "user_right") == [("1", "2")]
    assert ranking_spy.call_args.args[0].count() == 2
