"""Backtest a per-IP token-bucket rate limit.

Whether a request is rejected depends on earlier rejections, so part of the work is sequential.
Two exact optimizations keep that part small at any traffic volume:

* An IP that never uses more than half the bucket's capacity in half the refill time is never
  throttled. This rules out nearly all IPs.
* Within a cell (the time it takes to refill one token), the number of accepted requests depends
  only on the request count and the first and last timestamps. A flood therefore aggregates to a
  few rows per second.

The cells of the remaining IPs are grouped into time blocks, which are simulated in parallel, each
from an estimated entry state. The initial estimate is a full bucket, which is correct after an
idle period. Per-block summaries then refine the estimates, and blocks whose entry state changed
are simulated again. At convergence, each block starts from the previous block's exit state and
the result is exact. This usually takes two or three iterations, even for an IP that is never
idle, and at worst one iteration per block in a period of continuous traffic.

The bucket's only state is ``full_at``, the time at which it would be full again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    col,
    collect_list,
    concat,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from floodgauge.functions.numbers import floor_div, zero_if_null
from floodgauge.functions.times import MICROS_PER_SECOND
from floodgauge.operators.events import filter_known_clients
from floodgauge.operators.groups import top_per_group
from floodgauge.plans.inputs import load_requests
from floodgauge.sources.scratch import materialize, working_folder

# Each block spans the time it takes to refill this many tokens.
_BLOCK_TOKENS = 2**14
_BLOCK_KEYS = ["ip", "block"]


@dataclass(frozen=True)
class TokenBucket:
    """A bucket of ``capacity`` tokens, refilled by one token every ``token_us`` microseconds."""

    capacity: int = 20
    token_us: int = MICROS_PER_SECOND // 5

    @property
    def refill_us(self) -> int:
        """Time to refill an empty bucket, in microseconds."""
        return self.capacity * self.token_us

    @property
    def cell_us(self) -> int:
        """Cell duration, too short for the bucket to refill completely after a request."""
        return self.token_us if self.capacity > 1 else 1


def simulate_rate_limit(
    requests: DataFrame,
    bucket: TokenBucket = TokenBucket(),
    block_tokens: int = _BLOCK_TOKENS,
) -> DataFrame:
    """Return each IP's request count, simulated rejection count and first rejection time."""
    event_time_us = unix_micros("event_time")
    arrivals = filter_known_clients(requests).select(
        "ip",
        event_time_us.alias("at_us"),
        floor_div(event_time_us, bucket.cell_us).alias("cell"),
    )
    half_refill_period = floor_div(col("at_us"), math.ceil(bucket.refill_us / 2))
    client_stats = materialize(
        arrivals.groupBy("ip", half_refill_period)
        .count()
        .groupBy("ip")
        .agg(F.sum("count").alias("request_count"), F.max("count").alias("peak"))
    )
    candidate_ips = materialize(
        client_stats.filter(2 * col("peak") > bucket.capacity).select("ip")
    )
    throttled = _throttled_clients(
        cell_blocks(
            arrivals.join(candidate_ips, "ip", "left_semi"),
            block_tokens * bucket.token_us,
        ),
        bucket,
    )
    return client_stats.join(
        _first_rejections(arrivals, throttled, bucket), "ip", "left"
    ).select(
        "ip",
        "request_count",
        zero_if_null("refused_count").alias("refused_count"),
        "first_refused_at",
    )


def cell_blocks(arrivals: DataFrame, block_us: int) -> DataFrame:
    """Aggregate arrivals into one row per IP and time block, with a sorted ``cells`` array."""
    return (
        arrivals.groupBy("ip", "cell")
        .agg(
            F.min("at_us").alias("first_us"),
            F.max("at_us").alias("last_us"),
            count("*").alias("sent"),
        )
        .groupBy("ip", floor_div(col("first_us"), block_us).alias("block"))
        .agg(
            sort_array(collect_list(struct("first_us", "last_us", "sent"))).alias(
                "cells"
            ),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("sent").alias("sent"),
        )
    )


def _throttled_clients(blocks: DataFrame, bucket: TokenBucket) -> DataFrame:
    """Return each throttled IP's rejection count and first throttled cell with its bucket state."""
    with working_folder(blocks.sparkSession) as folder:
        blocks = materialize(blocks, folder)
        runs = _followed(blocks.withColumn("entry", col("first_us")), bucket)
        runs = materialize(runs.withColumn("exit_if_full", col("run.full_at")), folder)
        while not (
            changed_states := materialize(_propagate_entry_states(runs, bucket), folder)
        ).isEmpty():
            reruns = _followed(blocks.join(changed_states, _BLOCK_KEYS), bucket)
            runs = materialize(
                runs.join(changed_states, _BLOCK_KEYS, "left_anti").unionByName(reruns),
                folder,
            )
        return materialize(
            runs.filter(col("run.refused") > 0)
            .groupBy("ip")
            .agg(
                F.sum("run.refused").alias("refused_count"),
                floor_div(F.min("run.refusing_us"), bucket.cell_us).alias("cell"),
                min_by("run.refusing_full_at", "block").alias("full_at"),
            )
        )


def _followed(blocks: DataFrame, bucket: TokenBucket) -> DataFrame:
    """Simulate each block's cells from bucket state ``entry`` and add the result as ``run``."""

    def build_state(
        full_at, rejected_count, overflowed, rejection_cell_us, rejection_full_at
    ) -> Column:
        return struct(
            full_at.alias("full_at"),
            rejected_count.alias("refused"),
            overflowed.alias("overflowed"),
            rejection_cell_us.alias("refusing_us"),
            rejection_full_at.alias("refusing_full_at"),
        )

    def update_state(state: Column, cell: Column) -> Column:
        full_at = greatest(state["full_at"], cell["first_us"])
        available_us = cell["last_us"] + bucket.refill_us - full_at
        accepted = least(
            cell["sent"], call_function("div", available_us, lit(bucket.token_us))
        )
        has_rejections = state["refused"] > 0
        return build_state(
            full_at + accepted * bucket.token_us,
            state["refused"] + cell["sent"] - accepted,
            state["overflowed"] | (state["full_at"] < cell["first_us"]),
            when(has_rejections, state["refusing_us"]).otherwise(cell["first_us"]),
            when(has_rejections, state["refusing_full_at"]).otherwise(full_at),
        )

    zero = lit(0).cast("bigint")
    initial_state = build_state(col("entry"), zero, lit(False), zero, zero)
    return blocks.withColumn(
        "run", aggregate("cells", initial_state, update_state)
    ).drop("cells")


def _propagate_entry_states(runs: DataFrame, bucket: TokenBucket) -> DataFrame:
    """Propagate state through each IP's block summaries; return blocks with a new entry state."""
    summary = struct(
        "block", "first_us", "last_us", "sent", "entry", "exit_if_full", "run"
    )

    def append_exit_state(acc: Column, block: Column) -> Column:
        entry_state = greatest(element_at(acc, -1), block["first_us"])
        return concat(acc, array(_predict_exit_state(block, entry_state, bucket)))

    exit_states = aggregate(
        "blocks", array(lit(None).cast("bigint")), append_exit_state
    )
    entry_state = greatest("exits", "blocks.first_us")
    return (
        runs.groupBy("ip")
        .agg(sort_array(collect_list(summary)).alias("blocks"))
        .withColumn("exits", exit_states)
        .select("ip", inline(arrays_zip("blocks", "exits")))
        .filter(entry_state != col("blocks.entry"))
        .select("ip", "blocks.block", "blocks.exit_if_full", entry_state.alias("entry"))
    )


def _predict_exit_state(
    block: Column, entry_state: Column, bucket: TokenBucket
) -> Column:
    """Estimate a block's exit state. The result is exact for an already simulated entry state.

    With no rejections, each request adds one token interval. If the bucket overflowed, its exit
    state is independent of its entry state. If it ran empty, only the refill phase carries over.
    """
    run = block["run"]
    token_us = lit(bucket.token_us)
    unthrottled_exit = greatest(
        entry_state + block["sent"] * token_us, block["exit_if_full"]
    )
    empty_exit = block["last_us"] + bucket.refill_us
    return (
        when(entry_state == block["entry"], run["full_at"])
        .when(entry_state == block["first_us"], block["exit_if_full"])
        .when(
            run["refused"] == 0,
            least(
                unthrottled_exit,
                empty_exit - pmod(empty_exit - unthrottled_exit, token_us),
            ),
        )
        .when(run["overflowed"], run["full_at"])
        .otherwise(run["full_at"] - pmod(block["entry"] - entry_state, token_us))
    )


def _first_rejections(
    arrivals: DataFrame, throttled: DataFrame, bucket: TokenBucket
) -> DataFrame:
    """Find each IP's first rejection among the earliest requests in its first throttled cell."""
    cell_arrivals = arrivals.join(throttled, ["ip", "cell"])
    available_tokens = floor_div(
        col("at_us") + bucket.refill_us - col("full_at"), bucket.token_us
    )
    return (
        top_per_group(cell_arrivals, ["ip"], [col("at_us")], bucket.capacity + 1)
        .filter(col("rank") > available_tokens)
        .groupBy("ip", "refused_count")
        .agg(timestamp_micros(F.min("at_us")).alias("first_refused_at"))
    )


def rate_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a limit of 5 requests per second, with bursts of up to 20, on stored requests."""
    return simulate_rate_limit(load_requests(spark, data_dir))
