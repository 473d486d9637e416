"""Homomorphic fingerprints of documents as multisets of paragraphs, using only Spark SQL functions.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo 2^32 (the lattice hash of Bellare and Micciancio, "A new paradigm for
collision-free hashing", 1997). The fingerprint is independent of paragraph order and can be updated
incrementally when a paragraph is inserted or deleted.

The components (*lanes*) of a paragraph's vector are small and centred on zero, so sums rarely
overflow and the inner product of two fingerprints also estimates how many paragraphs they share.
This is suitable for detecting duplicates and edits, but is not secure against deliberate forgery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from floodgauge.llm.frames import let, text_or_empty

LANES = 128

_ENTRY_BITS = 12
_LANE_DIGITS = 8


def fingerprint_documents(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, as an array of ``lanes`` integers.

    Null and empty texts get an all-zero fingerprint. Long texts are hashed in full, in memory that
    does not grow with the number of lanes. Rows are hashed independently, so duplicate rows get the
    same fingerprint and empty input gives empty output. An existing ``fingerprint`` column is
    overwritten; other columns are preserved.
    """
    return docs.withColumn("fingerprint", fingerprint("text", lanes))


def fingerprint(text: Column | str, lanes: int = LANES) -> Column:
    """Return the fingerprint of a text's paragraphs (its non-empty lines, including duplicates)."""
    if lanes < 1:
        raise ValueError("a fingerprint needs at least one lane")
    return insert_paragraphs(array_repeat(lit(0), lanes), text)


def insert_paragraphs(state: Column, text: Column | str) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return _update_fingerprint(state, text, 1)


def delete_paragraphs(state: Column, text: Column | str) -> Column:
    """Return the fingerprint after deleting the paragraphs of ``text`` from the document."""
    return _update_fingerprint(state, text, -1)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two documents."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs (the Dice coefficient), from 0 to 1.

    Equal fingerprints score exactly 1, including those of two empty documents. The standard error
    is at most about ``1 / sqrt(lanes)``. A repeated paragraph is weighted by its count squared.
    """

    def sum_over_lanes(term_fn) -> Column:
        terms = zip_with(
            left.cast("array<double>"), right.cast("array<double>"), term_fn
        )
        return aggregate(terms, lit(0.0), lambda acc, value: acc + value)

    sq_distance = sum_over_lanes(lambda a, b: (a - b) * (a - b))
    sq_norm_sum = sum_over_lanes(lambda a, b: a * a + b * b)
    return greatest(1 - sq_distance / greatest(sq_norm_sum, lit(1.0)), lit(0.0))


def to_hex(state: Column) -> Column:
    """Encode a fingerprint as a string of eight lowercase hex digits per lane."""
    hex_lanes = transform(
        state, lambda lane: F.hex(lane.cast("long").bitwiseAND(2**32 - 1))
    )
    return lower(
        array_join(transform(hex_lanes, lambda d: lpad(d, _LANE_DIGITS, "0")), "")
    )


def from_hex(text: Column) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    hex_lanes = regexp_extract_all(text, lit(f".{{{_LANE_DIGITS}}}"), 0)
    return transform(
        hex_lanes, lambda lane: _wrap_to_int32(conv(lane, 16, 10).cast("long"))
    )


def _update_fingerprint(state: Column, text: Column | str, sign: int) -> Column:
    def accumulate_paragraph(acc: Column, paragraph: Column) -> Column:
        return let(
            unhex(sha2(paragraph, 256)),
            lambda digest: transform(
                acc, lambda total, lane: total + hash_lane(digest, lane)
            ),
        )

    def hash_lane(digest: Column, lane: Column) -> Column:
        value = shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS)
        return value if sign > 0 else -value

    paragraphs = regexp_extract_all(text_or_empty(text), lit(r"[^\r\n]+"), 0)
    return transform(
        aggregate(paragraphs, state.cast("array<long>"), accumulate_paragraph),
        _wrap_to_int32,
    )


def _wrap_to_int32(value: Column) -> Column:
    """Reduce a long modulo 2^32 to a signed 32-bit integer."""
    return shiftright(shiftleft(value, 32), 32).cast("int")
