"""Set similarity search using MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from floodgauge.functions.numbers import floor_div
from floodgauge.operators.groups import with_group_totals
from floodgauge.sources.scratch import materialize

# Sets with a Jaccard similarity of 0.4 collide in at least one band with probability 0.9999, and
# sets with a similarity of 0.05 with probability 0.002.
_BANDS = 360
_HASHES_PER_BAND = 4

_ITEMS_PER_SHARD = 10_000
_TILE = 256


def candidate_pairs(
    members: DataFrame, group_col: str, item_col: str, min_similarity: float = 0.3
) -> DataFrame:
    """Find ``(first, second)`` group pairs whose distinct items are likely similar, by MinHash.

    Two groups are compared only if a full band of their signatures matches. A pair is kept if
    both its size ratio and its 1-bit MinHash estimate reach ``min_similarity``. The estimate has
    an error of about 0.025 and needs under 200 bytes per group.
    """
    bands = materialize(
        _band_buckets(
            members.select(group_col, xxhash64(item_col).alias("item")), group_col
        )
    )
    bit_offset = col("band") * _HASHES_PER_BAND
    signatures = (
        bands.groupBy(group_col, "size", floor_div(bit_offset, 64).alias("word_no"))
        .agg(
            bit_or(call_function("shiftleft", col("last_bits"), bit_offset % 64)).alias(
                "word"
            )
        )
        .groupBy(group_col, "size")
        .agg(sort_array(collect_list(struct("word_no", "word")))["word"])
    )
    pairs = _pairs_in_buckets(bands, group_col)
    for side in ("first", "second"):
        pairs = pairs.join(signatures.toDF(side, f"{side}_size", f"{side}_bits"), side)
    size_cols = ("first_size", "second_size")
    word_distances = zip_with(
        "first_bits", "second_bits", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(word_distances, lit(0), lambda acc, x: acc + x)
    return (
        pairs.filter(least(*size_cols) >= min_similarity * greatest(*size_cols))
        .filter(
            1 - 2 * hamming_distance / (_BANDS * _HASHES_PER_BAND) >= min_similarity
        )
        .select("first", "second")
    )


def _pairs_in_buckets(bands: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct pairs of groups that share an LSH bucket.

    Buckets with identical members, which duplicate sets produce in many bands, are deduplicated.
    The self-join uses fixed-size tiles to spread a large bucket's pairs over many tasks.
    """
    bucket_window = Window.partitionBy("bucket")
    tiled = (
        bands.select(
            group_col,
            bit_xor(xxhash64(group_col)).over(bucket_window).alias("crowd_id"),
            floor_div(row_number().over(bucket_window.orderBy(group_col)), _TILE).alias(
                "tile"
            ),
            count("*").over(bucket_window).alias("crowd"),
        )
        .filter(col("crowd") > 1)
        .distinct()
    )
    tile = col("tile")
    last_tile = floor_div(col("crowd"), _TILE)
    left = tiled.select(
        col(group_col).alias("first"),
        "crowd_id",
        tile.alias("first_tile"),
        explode(sequence(tile, last_tile)).alias("second_tile"),
    )
    right = tiled.select(
        col(group_col).alias("second"),
        "crowd_id",
        explode(sequence(lit(0), tile)).alias("first_tile"),
        tile.alias("second_tile"),
    )
    return (
        left.hint("shuffle_hash")
        .join(right, ["crowd_id", "first_tile", "second_tile"])
        .filter(col("first") < col("second"))
        .select("first", "second")
        .distinct()
    )


def _band_buckets(members: DataFrame, group_col: str) -> DataFrame:
    """Compute a ``bucket`` per group and band, with the group ``size`` and MinHash ``last_bits``.

    Every item is replicated once per band. Items are therefore repartitioned by group first, in
    shards of bounded size, so that partial aggregation reduces the copies before the shuffle.
    """
    with_sizes = with_group_totals(members, [group_col], count("*").alias("size"))
    shard = pmod("item", floor_div(col("size"), _ITEMS_PER_SHARD) + 1)
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    minhashes = [
        F.min(xxhash64("item", "band", lit(i))) for i in range(_HASHES_PER_BAND)
    ]
    low_bits = sum(
        shiftleft(minhash.bitwiseAND(1), i) for i, minhash in enumerate(minhashes)
    )
    return (
        with_sizes.repartition(num_partitions, group_col, shard)
        .withColumn("band", explode(sequence(lit(1), lit(_BANDS))))
        .groupBy(group_col, "size", "band")
        .agg(xxhash64("band", *minhashes).alias("bucket"), low_bits.alias("last_bits"))
    )
