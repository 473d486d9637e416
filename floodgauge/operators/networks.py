"""IP ownership lookup using longest-prefix matching implemented as equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
)

from floodgauge.functions.addresses import (
    ADDRESS_BITS,
    ipv4_to_long,
    cidr_address,
    cidr_prefix_length,
)
from floodgauge.operators.projection import with_column_once
from floodgauge.sources.scratch import materialize

UNKNOWN_OWNER = "(unknown)"

_STRIDE = 8


def build_network_index(blocks: DataFrame) -> DataFrame:
    """Build the prefix lookup table for ``with_network``, dropping invalid CIDR blocks.

    Each block is expanded into its 8, 16, 24 or 32-bit prefixes. When blocks share a prefix,
    the most specific one is kept, with ties broken by the smallest ``block_id``.
    """
    valid_blocks = blocks.withColumns(
        {
            "address": cidr_address(col("cidr")),
            "length": cidr_prefix_length(col("cidr")),
        }
    ).dropna(subset=["address", "length"])
    length = col("length")
    aligned_length = (greatest(ceil(length / _STRIDE), lit(1)) * _STRIDE).cast("int")
    network = call_function("shiftright", col("address"), ADDRESS_BITS - length)
    prefixes = sequence(
        call_function("shiftleft", network, aligned_length - length),
        call_function("shiftleft", network + 1, aligned_length - length) - 1,
    )
    block = struct("cidr", "owner_name", "is_trusted")
    return materialize(
        valid_blocks.withColumn("prefix", explode(prefixes))
        .groupBy(_prefix_key(col("prefix"), aligned_length).alias("prefix_key"))
        .agg(min_by(block, struct(-length, "block_id")).alias("block"))
    )


def with_network(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add the ``cidr``, ``owner_name`` and ``is_trusted`` of the block containing each ``ip``.

    Null, invalid and unmatched addresses are untrusted and have an unknown owner. The lookup
    uses one join per prefix length and never duplicates rows, so it also works for streaming.
    """
    prefix_lengths = range(ADDRESS_BITS, 0, -_STRIDE)
    joined = with_column_once(df, "_address", ipv4_to_long(col("ip")))
    for length in prefix_lengths:
        join_key = _prefix_key(shiftright("_address", ADDRESS_BITS - length), length)
        lookup = index.toDF(f"_key_{length}", f"_block_{length}")
        joined = joined.join(lookup, join_key == col(f"_key_{length}"), "left")
    block = coalesce(*[f"_block_{length}" for length in prefix_lengths])
    return joined.select(
        *df.columns,
        block["cidr"].alias("cidr"),
        coalesce(block["owner_name"], lit(UNKNOWN_OWNER)).alias("owner_name"),
        coalesce(block["is_trusted"], lit(False)).alias("is_trusted"),
    )


def _prefix_key(prefix: Column, length: Column | int) -> Column:
    """Encode a prefix and its length as one join key, so all lengths share one lookup table."""
    return prefix * (ADDRESS_BITS + 1) + length
