"""Replay historical events on a new timeline and generate synthetic bursts for drills."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    when,
)

from floodgauge.functions.numbers import widen_to_decimal, zero_if_null
from floodgauge.functions.times import (
    MICROS_PER_SECOND,
    add_micros,
    epoch_micros,
    format_iso_timestamp,
    timestamp_literal,
)
from floodgauge.operators.ordered import (
    order_by_number,
    with_cumulative_aggregates,
    total,
)

# Event template that a live drill sends repeatedly: a failed login from a single IP address.
LOGIN_ATTACK = {
    "ip": "192.168.1.100",
    "original_time": "Attack_Injection",
    "method": "POST",
    "url": "/api/login",
    "status": 401,
    "delta_t": 0.0,
}

_LAST_MICROSECOND = epoch_micros(datetime.max)
_OVERFLOW_GAP_US = 10**18


@dataclass(frozen=True)
class Timeline:
    """The schedule and speed of an event table replay. Timestamps are in epoch microseconds."""

    start_us: int
    speed: float
    rounds: int
    round_us: int
    pause_us: int

    @property
    def end_us(self) -> int:
        """The timestamp of the last replayed event."""
        return (
            self.start_us
            + self.rounds * (self.round_us + self.pause_us)
            - self.pause_us
        )


def plan_timeline(
    events: DataFrame,
    start: datetime,
    speed: float = 2.0,
    rounds: int = 1,
    pause_s: float = 1.0,
) -> Timeline:
    """Compute the replay duration of ``events`` and pass it to ``build_timeline``."""
    return build_timeline(
        events.agg(replay_length(speed)).first()[0], start, speed, rounds, pause_s
    )


def replay_length(speed: float) -> Column:
    """Return the ``length_us`` aggregate: the sum of inter-arrival times divided by ``speed``."""
    if not 0 < speed < float("inf"):
        raise ValueError("the speed must be a positive number")
    return zero_if_null(F.sum(widen_to_decimal(_gap_us(speed)))).alias("length_us")


def build_timeline(
    duration_us: int, start: datetime, speed: float, rounds: int, pause_s: float
) -> Timeline:
    """Build a replay timeline, raising ``ValueError`` if it would run past the year 9999.

    The pause between rounds is not scaled by ``speed``.
    """
    if rounds < 1 or pause_s < 0:
        raise ValueError("rounds must be positive, and the pause must not be negative")
    timeline = Timeline(
        epoch_micros(start),
        speed,
        rounds,
        int(duration_us),
        round(pause_s * MICROS_PER_SECOND),
    )
    if timeline.end_us > _LAST_MICROSECOND:
        raise ValueError("the replay would run past the year 9999")
    return timeline


def retime_events(
    events: DataFrame, timeline: Timeline, keep_order: bool = False
) -> DataFrame:
    """Reschedule events on a timeline, in ``event_no`` order, with one copy per ``round_no``.

    Each event is delayed by its own scaled ``delta_t``. Only ``timestamp_iso`` changes; the new
    timestamp is also added as ``event_time``. With ``keep_order``, each partition holds
    consecutive events, at the cost of a sampling pass.
    """
    gap = _gap_us(timeline.speed)
    cumulative = with_cumulative_aggregates(
        events, order_by_number("event_no"), keep_order=keep_order, _elapsed=total(gap)
    )
    repeated = cumulative.withColumn(
        "round_no", explode(sequence(lit(0), lit(timeline.rounds - 1)))
    )
    round_offset = col("round_no").cast("bigint") * (
        timeline.round_us + timeline.pause_us
    )
    event_time = timestamp_micros(
        round_offset + timeline.start_us + zero_if_null("_elapsed") + gap
    )
    return (
        repeated.withColumn("event_time", event_time)
        .withColumn("timestamp_iso", format_iso_timestamp("event_time"))
        .drop("_elapsed")
    )


def generate_burst(
    spark: SparkSession,
    start_us: int,
    size: int = 500,
    step_us: int = 0,
    **fields: object,
) -> DataFrame:
    """Generate ``size`` events with the given fields, ``step_us`` apart from ``start_us``."""
    start_times = spark.range(1, numPartitions=1).select(
        timestamp_literal(start_us).alias("at")
    )
    return generate_bursts_at(start_times, "at", size, step_us, **fields)


def generate_bursts_at(
    start_times: DataFrame,
    time: str,
    size: int = 500,
    step_us: int = 0,
    **fields: object,
) -> DataFrame:
    """Generate one burst of events per row of ``start_times``, starting at its ``time`` column."""
    exploded = start_times.select(time, posexplode(array_repeat(lit(True), size)))
    event_time = add_micros(time, col("pos").cast("bigint") * step_us)
    literal_cols = [lit(value).alias(name) for name, value in fields.items()]
    return exploded.select(
        format_iso_timestamp(event_time).alias("timestamp_iso"), *literal_cols
    )


def _gap_us(speed: float) -> Column:
    """Return the scaled event delay, rounded half up; 0 unless ``delta_t`` is positive and finite.

    Floating-point error can put an exact half just below .5, so near-ties are rounded in decimal.
    """
    seconds = col("delta_t")
    micros = seconds / speed * MICROS_PER_SECOND
    is_float_safe = (micros < 2**36) & (F.abs(micros % 1 - 0.5) > 0.001)
    rounded = when(is_float_safe, floor(micros + 0.5)).otherwise(
        _decimal_gap_us(seconds, speed)
    )
    return when((seconds > 0) & (seconds < float("inf")), rounded).otherwise(0)


def _decimal_gap_us(seconds: Column, speed: float) -> Column:
    capped = least(seconds, lit(_OVERFLOW_GAP_US / MICROS_PER_SECOND * speed))
    divisor = Decimal(str(speed)) / MICROS_PER_SECOND
    dividend = capped.try_cast("decimal(37,24)") + lit(divisor / 2)
    micros = call_function("div", dividend, lit(divisor))
    return coalesce(micros, lit(_OVERFLOW_GAP_US))
