"""Find every fixed-length window whose content also starts earlier in the corpus.

This is the distributed stage of both passage deduplication methods. A ``Matcher`` supplies the
algorithm: it selects an *anchor* in each window based only on the window's content, so that equal
windows have equal anchors, and it compares the windows that share an anchor exactly. Consecutive
windows with the same anchor form a *segment*.

1. Split documents into overlapping pieces, so that no step depends on document length.
2. Count all anchors, using a few bytes for each, to find those that occur more than once.
3. Extract only the segments of those anchors, group them by anchor and match them.
4. Salt skewed anchors into several groups. The first occurrences within those groups go through
   steps 2 to 4 again, each window as its own anchor, until no group needs salting.

Hashes are only used for partitioning. A collision costs time but never changes the result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from floodgauge.llm.arrays import (
    combined,
    frugal,
    ragged_indices,
    release_memory,
    run_start_mask,
    slice_batch_by_bytes,
    sliding_window_reduce,
)
from floodgauge.llm.frames import (
    document_key_columns,
    ceil_div,
    stored,
    text_or_empty,
    join_lookup,
)
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import working_folder

GROUP_SEGMENTS = 2048
MAX_WINDOW_LENGTH = 4096

_WINDOWS_PER_PIECE = 2**16
_SLICE_BYTES = 2**18
_ANCHOR_BUFFER_RECORDS = 2**18
_MATCHING_BYTES = 2**20

# Segment record used to count anchors. ``first`` is the index of its first window in the piece,
# ``lead`` the offset from there to the anchor, and ``weight`` the number of occurrences that the
# record represents.
_SEGMENT_RECORD_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("piece", "i8"),
        ("first", "u2"),
        ("windows", "u2"),
        ("lead", "u2"),
        ("weight", "u4"),
    ]
)
_PIECE_SCHEMA = "doc long, variant long, start long, body binary, piece long"
_SHARED_ANCHOR_SCHEMA = (
    "anchor long, piece long, first long, windows long, lead long, crowd long"
)
_SEGMENT_SCHEMA = (
    "anchor long, part long, doc long, variant long, start long, windows long, lead long, "
    "body binary"
)
_MATCH_RESULT_SCHEMA = "doc long, variant long, start long, stop long, body binary"


@dataclass(frozen=True)
class TextUnits:
    """A batch of texts flattened into one sequence of units (bytes or words).

    Text ``i`` spans the units from ``offsets[i]`` up to ``offsets[i + 1]``. For words, ``starts``
    and ``stops`` hold the byte offsets; if they are unset, every byte is a unit.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None

    def cut(self, first_units: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the bytes of the slices of ``sizes`` units that start at ``first_units``."""
        begin, end = first_units, first_units + sizes
        if self.starts is not None:
            begin, end = self.starts[begin], self.stops[end - 1]
        data = self.data.tobytes()
        return pa.array(
            [data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()
        )


class Matcher(Protocol):
    """Strategy for finding duplicate windows of ``length`` units."""

    length: int

    def units(self, texts: pa.Array) -> TextUnits:
        """Tokenize texts into the units that windows are made of."""

    def unit_names(self, units: TextUnits, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each unit."""

    def anchors(self, unit_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor position and anchor hash of each window over ``unit_hashes``."""

    def bytes_per_anchor(self) -> float:
        """Estimate the bytes of text per segment, used to size the anchor count buckets."""

    def repeated(
        self, segments: TextUnits, group_ids: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Flag windows that equal an earlier one. Expects segments by group, then corpus order."""


def with_repeated_spans(
    docs: DataFrame, matcher: Matcher, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Add ``removed_spans`` and ``n_removed`` for the units in windows that also start earlier.

    Spans are maximal, ascending, half-open ``(start, stop)`` pairs of zero-based unit offsets.
    ``group_segments`` is the segment count above which an anchor is salted into several groups.
    """
    if not 1 <= matcher.length <= MAX_WINDOW_LENGTH:
        raise ValueError(f"the window length must be between 1 and {MAX_WINDOW_LENGTH}")
    if group_segments < 4:
        raise ValueError("groups must have room for at least 4 segments")
    keys = document_key_columns()
    texts = docs.select(
        *[key.alias(name) for name, key in keys.items()],
        lit(0).cast("long").alias("start"),
        text_or_empty().cast("binary").alias("body"),
    )
    span_dfs = []
    with working_folder(docs.sparkSession) as folder:
        for depth in itertools.count():
            results = _run_match_pass(texts, matcher, depth, group_segments, folder)
            span_dfs.append(results.filter(col("body").isNull()).drop("body"))
            texts = results.filter(col("body").isNotNull()).drop("stop")
            if texts.isEmpty():
                break
        spans = stored(_merge_overlapping_spans(reduce(DataFrame.union, span_dfs)))
    removed = coalesce("removed_spans", array())
    total = aggregate(
        removed, lit(0).cast("long"), lambda acc, s: acc + s["stop"] - s["start"]
    )
    return join_lookup(docs, keys, spans).withColumns(
        {"removed_spans": removed, "n_removed": total}
    )


def gaps_between(spans: Column, size: Column) -> Column:
    """Return the possibly empty ``(start, stop)`` ranges of ``size`` units outside ``spans``."""
    return zip_with(
        concat(array(lit(0)), spans["stop"]),
        concat(spans["start"], array(size)),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def _run_match_pass(
    texts: DataFrame,
    matcher: Matcher,
    depth: int,
    group_segments: int,
    folder: Location,
) -> DataFrame:
    """Return confirmed duplicate spans (null ``body``) and unresolved spans for the next pass."""
    with working_folder(texts.sparkSession) as scratch:
        segments = _extract_shared_segments(
            texts, matcher, depth, group_segments, scratch
        )
        buckets = lit(_bucket_count(segments, _MATCHING_BYTES))
        return stored(
            segments.withColumn("bucket", pmod(xxhash64("anchor", "part"), buckets))
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _match_groups(matcher, bucket), _MATCH_RESULT_SCHEMA
            ),
            folder,
        )


def _extract_shared_segments(
    texts: DataFrame,
    matcher: Matcher,
    depth: int,
    group_segments: int,
    folder: Location,
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once, salting skewed anchors."""
    bytes_per_record = matcher.bytes_per_anchor() if depth == 0 else 1
    buckets = _bucket_count(texts, bytes_per_record * _ANCHOR_BUFFER_RECORDS)
    shared_anchors = (
        texts.mapInArrow(
            partial(_emit_anchor_records, matcher, depth, buckets),
            "bucket long, records binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_shared_anchors(bucket), _SHARED_ANCHOR_SCHEMA
        )
    )
    segment = struct("anchor", "part", "first", "windows", "lead")
    with working_folder(texts.sparkSession) as scratch:
        segments_by_piece = (
            _salt_skewed_anchors(
                stored(shared_anchors, scratch), group_segments, scratch
            )
            .groupBy("piece")
            .agg(collect_set(segment).alias("wanted"))
        )
        return stored(
            texts.mapInArrow(partial(_split_into_pieces, matcher), _PIECE_SCHEMA)
            .join(segments_by_piece, "piece")
            .mapInArrow(partial(_slice_segments, matcher), _SEGMENT_SCHEMA),
            folder,
        )


def _bucket_count(df: DataFrame, bucket_bytes: float) -> int:
    total_bytes = df.agg(F.sum(F.length("body"))).first()[0] or 0
    return (
        int(total_bytes / bucket_bytes)
        + df.sparkSession.sparkContext.defaultParallelism
    )


def _salt_skewed_anchors(
    segments: DataFrame, group_segments: int, folder: Location
) -> DataFrame:
    """Add a ``part`` salt to the segments of skewed anchors; all other segments get -1."""
    skewed_anchors = segments.filter(col("crowd") > group_segments).select(
        "anchor", ceil_div("crowd", group_segments).alias("parts")
    )
    salt = coalesce(pmod(xxhash64("piece", "first"), "parts"), lit(-1))
    return segments.join(stored(skewed_anchors, folder), "anchor", "left").withColumn(
        "part", salt
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc", "variant").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = [
        F.min("start").cast("int").alias("start"),
        F.max("stop").cast("int").alias("stop"),
    ]
    return (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc", "variant", "span")
        .agg(struct(*bounds).alias("bounds"))
        .groupBy("doc", "variant")
        .agg(sort_array(collect_list("bounds")).alias("removed_spans"))
    )


def _split_into_pieces(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping pieces so that each window is fully contained in exactly one."""
    for input_batch in batches:
        for batch in slice_batch_by_bytes(
            _deduplicate_positions(input_batch), "body", _SLICE_BYTES
        ):
            units = matcher.units(batch["body"])
            n_windows = np.maximum(np.diff(units.offsets) - matcher.length + 1, 0)
            row, piece_idx = ragged_indices(-(-n_windows // _WINDOWS_PER_PIECE))
            offset = piece_idx * _WINDOWS_PER_PIECE
            size = (
                np.minimum(n_windows[row] - offset, _WINDOWS_PER_PIECE)
                + matcher.length
                - 1
            )
            doc, variant, start = (column[row] for column in _position_arrays(batch))
            start = start + offset
            piece_hash = reduce(
                combined, (key.view(np.uint64) for key in (doc, variant, start))
            )
            body = units.cut(units.offsets[row] + offset, size)
            pieces = pa.record_batch(
                [doc, variant, start, body, piece_hash.view(np.int64)],
                ["doc", "variant", "start", "body", "piece"],
            )
            yield from slice_batch_by_bytes(pieces, "body", 2 * _SLICE_BYTES)


def _position_arrays(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in ("doc", "variant", "start")]


def _deduplicate_positions(rows: pa.RecordBatch | pa.Table, *group_cols: str):
    """Sort and deduplicate rows by ``group_cols`` and corpus position."""
    keys = [*group_cols, "doc", "variant", "start"]
    order = np.lexsort([rows[key].to_numpy() for key in reversed(keys)])
    return rows.take(
        order[run_start_mask(*(rows[key].to_numpy()[order] for key in keys))]
    )


def _emit_anchor_records(
    matcher: Matcher, depth: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for pieces in _split_into_pieces(matcher, batches):
        buffer.append(_build_segment_records(matcher, depth, pieces))
        n_buffered += len(buffer[-1])
        if n_buffered >= _ANCHOR_BUFFER_RECORDS:
            yield _pack_by_bucket(np.concatenate(buffer), buckets)
            buffer, n_buffered = [], 0
    if buffer:
        yield _pack_by_bucket(np.concatenate(buffer), buckets)
    release_memory()


def _build_segment_records(
    matcher: Matcher, depth: int, pieces: pa.RecordBatch
) -> np.ndarray:
    units = matcher.units(pieces["body"])
    unit_hashes = matcher.unit_names(units, depth)
    if depth == 0:
        anchor_pos, anchor_hashes = matcher.anchors(unit_hashes)
    else:
        anchor_hashes = sliding_window_reduce(unit_hashes, matcher.length, combined)
        anchor_pos = np.arange(len(anchor_hashes))
    window_stops = units.offsets[1:] - matcher.length + 1
    is_boundary = np.append(run_start_mask(anchor_pos, anchor_hashes), True)
    is_boundary[units.offsets[:-1]] = is_boundary[window_stops] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(units.offsets, bounds[:-1], "right") - 1
    within_piece = bounds[:-1] < window_stops[row]
    first = bounds[:-1][within_piece]
    row = row[within_piece]

    records = np.zeros(len(first), _SEGMENT_RECORD_DTYPE)
    records["anchor"] = anchor_hashes[first].view(np.int64)
    records["piece"] = pieces["piece"].to_numpy()[row]
    records["first"] = first - units.offsets[row]
    records["windows"] = np.diff(bounds)[within_piece]
    records["lead"] = anchor_pos[first] - first
    return records


def _pack_by_bucket(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Serialize records by bucket, with each anchor's local count on one record in its own bucket.

    The remaining records are already known to share an anchor. They get weight 0 and are bucketed
    by piece instead, so that a frequent anchor does not cause skew.
    """
    _, first_idx, counts = np.unique(
        records["anchor"], return_index=True, return_counts=True
    )
    records["weight"][first_idx] = counts
    bucket_ids = (
        np.where(records["weight"] > 0, records["anchor"], records["piece"]) % buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = np.flatnonzero(run_start_mask(bucket_ids[order]))
    blocks = [block.tobytes() for block in np.split(records[order], bounds[1:])]
    return pa.record_batch({"bucket": bucket_ids[order[bounds]], "records": blocks})


@frugal
def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the segments that share an anchor; one per anchor holds their count in ``crowd``."""
    records = np.frombuffer(
        b"".join(bucket["records"].to_pylist()), _SEGMENT_RECORD_DTYPE
    )
    _, first_idx, anchor_idx = np.unique(
        records["anchor"], return_index=True, return_inverse=True
    )
    totals = np.bincount(anchor_idx, records["weight"]).astype(np.int64)
    segment_counts = np.zeros(len(records), np.int64)
    segment_counts[first_idx] = totals
    is_shared = (records["weight"] == 0) | (totals[anchor_idx] > 1)
    columns = {
        name: records[name][is_shared].astype(np.int64)
        for name in _SEGMENT_RECORD_DTYPE.names[:-1]
    }
    return pa.table({**columns, "crowd": segment_counts[is_shared]})


def _slice_segments(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for pieces in slice_batch_by_bytes(input_batch, "body", _SLICE_BYTES):
            units = matcher.units(pieces["body"])
            segments = pieces["wanted"].flatten()
            row, _ = ragged_indices(pieces["wanted"].value_lengths().to_numpy())
            fields = [field.to_numpy() for field in segments.flatten()]
            first, n_windows = fields[2:4]
            # If two piece hashes collide, the join also gives each piece the other's segments.
            in_bounds = (
                first + n_windows + matcher.length - 1 <= np.diff(units.offsets)[row]
            )
            # Adjacent segments overlap, so storing them in order improves compression.
            order = np.lexsort((first, row))
            order = order[in_bounds[order]]
            row, anchor, part, first, n_windows, lead = (
                column[order] for column in (row, *fields)
            )
            doc, variant, start = (column[row] for column in _position_arrays(pieces))
            body = units.cut(units.offsets[row] + first, n_windows + matcher.length - 1)
            yield pa.record_batch(
                [anchor, part, doc, variant, start + first, n_windows, lead, body],
                [
                    "anchor",
                    "part",
                    "doc",
                    "variant",
                    "start",
                    "windows",
                    "lead",
                    "body",
                ],
            )


@frugal
def _match_groups(matcher: Matcher, bucket: pa.Table) -> pa.Table:
    segments = _deduplicate_positions(bucket, "anchor", "part")
    anchor, part, n_windows, lead = (
        segments[name].to_numpy() for name in ("anchor", "part", "windows", "lead")
    )
    units = matcher.units(segments["body"])
    is_repeat = matcher.repeated(
        units, np.cumsum(run_start_mask(anchor, part)) - 1, lead
    )

    segment_idx, window_idx = ragged_indices(n_windows)
    runs = np.flatnonzero(run_start_mask(segment_idx, is_repeat))
    size = np.diff(runs, append=len(segment_idx)) + matcher.length - 1
    segment_idx, window_idx, is_repeat = (
        segment_idx[runs],
        window_idx[runs],
        is_repeat[runs],
    )
    doc, variant, start = (column[segment_idx] for column in _position_arrays(segments))
    start = start + window_idx
    spans = pa.table(
        {"doc": doc, "variant": variant, "start": start, "stop": start + size}
    )
    unresolved = ~is_repeat & (part[segment_idx] >= 0)
    bodies = units.cut(
        (units.offsets[segment_idx] + window_idx)[unresolved], size[unresolved]
    )
    return pa.concat_tables(
        [
            spans.filter(is_repeat).append_column(
                "body", pa.nulls(is_repeat.sum(), pa.binary())
            ),
            spans.filter(unresolved).append_column("body", bodies),
        ]
    )
