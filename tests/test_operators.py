"""Test the distributed operators against naive single-task reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    desc,
    lag,
    lead,
    shiftright,
)

from floodgauge.operators.graphs import connected_components
from floodgauge.operators.groups import top_per_group, with_group_totals
from floodgauge.operators.networks import (
    UNKNOWN_OWNER,
    build_network_index,
    with_network,
)
from floodgauge.operators.ordered import (
    order_by_number,
    with_cumulative_aggregates,
    cumulative_max,
    latest,
    lowest,
    total,
    with_bounded_window_columns,
)
from floodgauge.operators.ranges import SlotRanges
from floodgauge.operators.similarity import candidate_pairs
from floodgauge.operators.spans import join_within_spans, merge_spans
from floodgauge.operators.windows import (
    SlotAggregate,
    distinct_per_window,
    sliding_counts,
    aggregate_windows,
)
from tests.builders import at, make_df, collect_sorted_rows
from tests.comparison import assert_same_rows

YEAR_1969 = -50 * 365 * 86_400


@pytest.fixture
def rng() -> random.Random:
    return random.Random(3)


@pytest.fixture
def sequence(spark, rng):
    """Return rows with skewed keys and sequence numbers clustered around block boundaries."""
    centres = (-(2**62), -(2**40), 0, 2**16, 2**17, 2**40, 2**63 - 50)
    numbers = {centre + rng.randrange(-40, 40) for centre in centres for _ in range(40)}
    rows = [
        (rng.choice("aaaab"), number, rng.choice([None, *range(-9, 9)]))
        for number in numbers
    ]
    return make_df(spark, "key string, no bigint, value bigint", rows)


@pytest.fixture
def traffic(spark, rng):
    rows = [
        (
            at(origin + rng.uniform(-70, 70)),
            rng.choice([None, *"abcde"]),
            rng.randrange(100),
        )
        for origin in (0, YEAR_1969)
        for _ in range(150)
    ]
    return make_df(
        spark, "event_time timestamp, key string, size bigint", [*rows, (at(0), "a", 1)]
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_cumulative_aggregates_match_unbounded_window(sequence, keys):
    value = col("value")
    aggs = dict(
        sum=total(value),
        max=cumulative_max(value),
        min=lowest(value),
        last=latest(value),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = sequence.withColumns(
        {name: getattr(F, name)(value).over(window) for name in aggs}
    )
    assert_same_rows(
        with_cumulative_aggregates(sequence, order_by_number("no"), keys, **aggs),
        expected,
    )


@pytest.mark.parametrize("block_bits", [0, 2, 5])
def test_lag_and_lead_work_across_blocks_of_any_size(sequence, block_bits):
    def build_columns(window):
        return {"back": lag("no", 2).over(window), "ahead": lead("no", 2).over(window)}

    actual = with_bounded_window_columns(
        sequence, "no", shiftright("no", block_bits), 2, build_columns, ["key"]
    )
    assert_same_rows(
        actual,
        sequence.withColumns(build_columns(Window.partitionBy("key").orderBy("no"))),
    )


def test_group_totals_match_window_aggregate(sequence):
    actual = with_group_totals(sequence, ["key"], F.sum("value").alias("sum"))
    group_window = Window.partitionBy("key")
    assert_same_rows(
        actual, sequence.withColumn("sum", F.sum("value").over(group_window))
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_with_and_without_window_group_limit(spark, count):
    df = spark.range(4000).withColumn("key", col("id") < 2)
    actual = top_per_group(df, ["key"], [desc("id")], count)
    expected = [(0, 2), (1, 1), *[(4000 - rank, rank) for rank in range(count, 0, -1)]]
    assert collect_sorted_rows(actual, "id", "rank") == expected


@pytest.mark.parametrize(("size_s", "slide_s"), [(10, 2), (2, 2), (45, 1), (300, 3)])
def test_sliding_counts_match_builtin_window(traffic, size_s, slide_s):
    window = F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds")
    actual = sliding_counts(traffic, size_s, slide_s)
    expected = traffic.groupBy(window).count().select("window.*", "count")
    assert_same_rows(actual, expected.toDF(*actual.columns))


def test_window_size_must_be_multiple_of_slide(traffic):
    with pytest.raises(ValueError, match="multiple"):
        sliding_counts(traffic, 10, 3)


@pytest.mark.parametrize(
    "ways", [["sum", "max", "bit_or"], ["sum", "max", "bit_or"] * 2]
)
def test_keyed_aggregates_match_builtin_window(traffic, ways):
    aggs = {
        f"tally_{i}": SlotAggregate(col("size"), agg_name)
        for i, agg_name in enumerate(ways)
    }
    actual = aggregate_windows(traffic, ["key"], **aggs)
    start = F.window("event_time", "10 seconds", "2 seconds")["start"]
    agg_exprs = [call_function(agg_name, col("size")) for agg_name in ways]
    expected = traffic.groupBy("key", start).agg(F.count("*"), *agg_exprs)
    assert_same_rows(actual, expected.toDF(*actual.columns))


def test_distinct_counts_match_builtin_window(traffic):
    actual = distinct_per_window(
        traffic, keys=col("key"), sizes=col("size").cast("string")
    )
    start = F.window("event_time", "10 seconds", "2 seconds")["start"]
    expected = traffic.groupBy(start).agg(count_distinct("key"), count_distinct("size"))
    assert_same_rows(actual, expected.toDF(*actual.columns))


@pytest.mark.parametrize("block_s", [1, 25, 10_000])
def test_spans_merge_across_blocks_of_any_size(spark, rng, block_s):
    starts = sorted(rng.choices(range(-300, 300), k=150))
    expected = []
    for start in starts:
        if expected and start <= expected[-1][1]:
            merged_start, _, count = expected.pop()
            expected.append((merged_start, start + 5, count + 1))
        else:
            expected.append((start, start + 5, 1))
    rows = [(at(start), at(start + 5), 1) for start in starts]
    spans = make_df(spark, "start timestamp, end timestamp, parts bigint", rows)
    assert (
        collect_sorted_rows(merge_spans(spans, "start", "end", block_s, parts=F.sum))
        == expected
    )


def test_range_join_matches_half_open_spans_by_key(spark):
    spans = make_df(
        spark, "key string, start timestamp, end timestamp", [("a", at(-60), at(180))]
    )
    rows = [
        (key, at(time))
        for key in "ab"
        for time in (-60.000001, -60, 61, 179.999999, 180)
    ]
    points = make_df(spark, "key string, time timestamp", rows)
    joined = join_within_spans(points, "time", spans, "start", "end", ["key"])
    assert collect_sorted_rows(joined, "key", "time") == [
        ("a", -60),
        ("a", 61),
        ("a", 179.999999),
    ]


def test_ranges_of_any_length_cover_each_slot_exactly_once(spark, rng):
    def sample_slot() -> int:
        return 2 * rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 8))

    slots = [sample_slot() for _ in range(300)]
    bounds = {
        tuple(sorted(rng.choices([*slots[:20], sample_slot()], k=2))) for _ in range(12)
    }
    series = make_df(
        spark, "time timestamp, points bigint", [(at(time), 1) for time in slots]
    )
    rows = [(at(first), at(last)) for first, last in bounds]
    ranges = SlotRanges(
        make_df(spark, "first timestamp, last timestamp", rows), "first", "last"
    )
    assert collect_sorted_rows(ranges.aggregate(series, "time", points=F.sum)) == [
        (first, last, sum(first <= time <= last for time in slots) or None)
        for first, last in sorted(bounds)
    ]
    assert collect_sorted_rows(
        ranges.mark(series, "time", "inside"), "time", "inside"
    ) == [
        (time, any(first <= time <= last for first, last in bounds))
        for time in sorted(slots)
    ]


def test_longest_prefix_match_for_all_prefix_lengths(spark, rng):
    def format_ipv4(address: int) -> str:
        return ".".join(map(str, address.to_bytes(4)))

    addresses = [0x0A010203 ^ rng.getrandbits(rng.randrange(33)) for _ in range(400)]
    blocks = [(i, rng.choice(addresses), i % 33) for i in rng.sample(range(99), 99)]

    def find_owner(address: int) -> str:
        matches = [
            (-length, i)
            for i, base, length in blocks
            if (base ^ address) >> (32 - length) == 0
        ]
        return str(min(matches)[1])

    rows = [
        (i, f"{format_ipv4(base)}/{length}", str(i), True) for i, base, length in blocks
    ]
    index = build_network_index(make_df(spark, "network_blocks", rows))
    expected = {format_ipv4(address): find_owner(address) for address in addresses}
    expected |= dict.fromkeys(
        [None, "10.1.2.256", "10.1.2", "10.1.2.3\n"], UNKNOWN_OWNER
    )
    actual = with_network(make_df(spark, "ip string", zip(expected)), index)
    assert dict(collect_sorted_rows(actual, "ip", "owner_name")) == expected


def test_connected_components_of_chain_star_and_clique(spark, rng):
    nodes = rng.sample(range(1000), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    clique = nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *combinations(clique, 2),
    ]
    roots = connected_components(make_df(spark, "one bigint, other bigint", edges))
    assert collect_sorted_rows(roots) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
        if node != min(component)
    )


def test_candidate_pairs_are_complete_across_tiles_and_exclude_disjoint_groups(spark):
    similar = [(group, "shared") for group in range(270)]
    disjoint = [(group, f"own {group}") for group in range(1000, 1050)]
    pairs = candidate_pairs(
        make_df(spark, "id bigint, item string", similar + disjoint), "id", "item"
    )
    assert collect_sorted_rows(pairs) == list(combinations(range(270), 2))
