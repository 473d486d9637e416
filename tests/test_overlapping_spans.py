"""Test that counts over overlapping spans are exact and do not duplicate rows for each span."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col

from floodgauge.models import signatures
from floodgauge.operators.frequent import find_frequent_items
from floodgauge.operators.networks import build_network_index
from floodgauge.sources.scratch import materialize
from tests.builders import at, event, make_df, make_requests_df, collect_sorted_rows


@pytest.mark.parametrize("share", [0.0, 0.1])
def test_frequent_items_are_exact_across_hours_and_buckets(spark, share):
    rng = random.Random(3)
    rows = [
        (
            row_id,
            60 * rng.randrange(-150, 150),
            rng.randint(1, 4),
            rng.randrange(10),
            item_b,
        )
        for row_id, item_b in enumerate(rng.choices([None, 20, *range(21, 40)], k=400))
    ]
    spans = [
        (i, *sorted(60 * rng.randrange(-160, 160) for _ in "ab")) for i in range(20)
    ]
    spans += [spans[0], (20, -(10**7), 10**8), (21, rows[0][1], rows[0][1]), (22, 1, 2)]
    totals, weights = Counter(), defaultdict(Counter)
    for span_id, first, last in spans:
        for _, time, weight, *items in rows:
            if first <= time <= last:
                totals[span_id] += weight
                weights[span_id].update(
                    {item: weight for item in items if item is not None}
                )
    actual = find_frequent_items(
        make_df(
            spark,
            "row_id bigint, time timestamp, weight bigint, a bigint, b bigint",
            [(row_id, at(time), *rest) for row_id, time, *rest in rows],
        ),
        array("a", "b"),
        col("item") == col("a"),
        make_df(
            spark,
            "span_id bigint, first timestamp, last timestamp",
            [(i, at(first), at(last)) for i, first, last in spans],
        ),
        share,
        cell_rows=30,
    )
    assert collect_sorted_rows(actual.totals) == sorted(totals.items())
    assert collect_sorted_rows(
        actual.items, "span_id", "item", "weight", "label"
    ) == sorted(
        (span_id, item, weight, item < 10)
        for span_id, item_weights in weights.items()
        for item, weight in item_weights.items()
        if weight / totals[span_id] > share
    )


def test_overlapping_reports_do_not_duplicate_materialized_requests(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(signatures, "materialize", spy_materialize)
    # Simulate a URL scan that crosses midnight and is covered by 20 overlapping reports.
    events = [event(i - 200, ip="10.99.0.1", url=f"/{i}") for i in range(400)]
    events += [event(-5000)] * 100
    reports = [(i, None, at(-200 - i), at(200 + i)) for i in range(20)]
    rules = signatures.learn_rules(
        make_requests_df(spark, events),
        make_df(spark, "attack_reports", reports),
        build_network_index(make_df(spark, "network_blocks", [])),
    )
    assert (
        collect_sorted_rows(rules, "rule", "matched_requests")
        == [("ip = '10.99.0.1'", 400)] * 20
    )
    assert max(table.count() for table in materialized_dfs) <= len(events)
