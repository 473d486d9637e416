"""Builders for small test inputs. All IP addresses, log lines and logins are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from floodgauge.operators.events import counted_requests
from floodgauge.schemas import TABLE_SCHEMAS

# Test times are offsets in seconds from midnight, so small negative values fall on the previous day.
MIDNIGHT = datetime(2019, 1, 22)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def event(seconds: float, **fields) -> dict:
    """Build a request event at the given time, with ``fields`` overriding the defaults."""
    defaults = {
        "ip": "10.0.0.1",
        "timestamp_iso": at(seconds).isoformat(),
        "original_time": "-",
        "method": "GET",
        "url": "/",
        "status": 200,
        "delta_t": 0.0,
    }
    return defaults | fields


def log_line(
    seconds: float, url: str = "/", ip: str = "10.0.0.1", zone=" +0100", size=10
) -> str:
    return f'{ip} - - [{at(seconds):%d/%b/%Y:%H:%M:%S}{zone}] "GET {url} HTTP/1.1" 200 {size}'


def numbered(events: Iterable[dict]) -> list[dict]:
    return [
        {"event_no": event_no} | fields
        for event_no, fields in enumerate(events, start=1)
    ]


def make_message_rows(*deliveries: Iterable[dict | bytes | None]) -> list[dict]:
    """Build topic message rows from one list of events or raw payloads per delivery."""
    rows = []
    for delivery_no, payloads in enumerate(deliveries):
        for payload in payloads:
            encoded = (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            )
            metadata = {
                "partition_no": 0,
                "offset_no": len(rows),
                "delivery_no": delivery_no,
            }
            rows.append(metadata | {"arrived_at": at(0), "payload": encoded})
    return rows


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    names = [name for name, _ in columns]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_requests_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return counted_requests(make_df(spark, "request_events", numbered(events)))


def write_tables(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls first, converting timestamps to seconds from ``MIDNIGHT``."""

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime):
            return (value.replace(tzinfo=None) - MIDNIGHT).total_seconds()
        return value

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
