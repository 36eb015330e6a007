"""Tests for partition sizing in the user history job."""

from __future__ import annotations

import re

from roamlake.operators import joins
from roamlake.plans.user_history import publish_user_history
from tests.building import day, make_event_df, message, make_zone_index
from tests.comparing import collect_sorted
from tests.measuring import written_plans


def test_partition_count_accounts_for_user_days_per_as_of_date(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    events = [message(user, f"05-{n}") for user in range(40) for n in range(10, 20)]
    with written_plans() as plans:
        publish_user_history(
            make_event_df(spark, events), make_zone_index(spark), f"{tmp_path}/history"
        )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(user_id#\d+L, (\d+)\), REPARTITION", plans[-1][1]
    )
    assert int(num_partitions) >= 40 * 10 * 10 / 200
    history = collect_sorted(spark.read.parquet(f"{tmp_path}/history"))
    assert history == [(user, day("05-10"), None, "Sydney", None) for user in range(40)]
