"""Learn a site's endpoint templates, such as ``/product/{id}/{*}``, from its URLs.

Query strings are dropped because they carry cache-busting values. Numbers and long hexadecimal
tokens are always treated as IDs. Any other segment becomes a wildcard if its position in the path
has high cardinality and its value is infrequent at that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from floodgauge.functions.numbers import floor_div
from floodgauge.functions.requests import url_path
from floodgauge.operators.groups import with_group_totals
from floodgauge.operators.windows import (
    SLOTS_PER_WINDOW,
    SlotAggregate,
    slot_counts,
    aggregate_windows,
)
from floodgauge.plans.inputs import load_requests
from floodgauge.profiles import THRESHOLD
from floodgauge.sources.scratch import materialize

_ID_PATTERN = r"(?<=/)(?:\d++|[0-9a-fA-F-]{16,}+)(?=[/.]|\z)"
_STEM_PATTERN = r"(?s)^(?!/?\{id\})/?+.+?(?=\.[A-Za-z0-9]{1,4}\z|\z)"
_SEGMENT_SEPARATOR = r"(?<!^)/"

# Require a minimum weight, since in a small sample even a value seen once has a large share.
_MIN_LITERAL_WEIGHT = 5


def learn_templates(
    paths: DataFrame,
    min_cardinality: int = 12,
    min_section_share: float = 0.001,
    min_segment_share: float = 0.2,
) -> DataFrame:
    """Infer a ``template`` for each distinct ``path``, weighted by its ``weight``.

    At a position with at least ``min_cardinality`` distinct values, a value stays literal only with
    a large enough share of the weight: ``min_section_share`` for the first segment and
    ``min_segment_share`` for later ones. First segments are grouped into top-level files and
    sections; later positions are evaluated separately for each section and depth.
    """
    masked = paths.withColumn("shape", regexp_replace("path", _ID_PATTERN, "{id}"))
    shapes = materialize(
        masked.groupBy("shape")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("segments", split("shape", _SEGMENT_SEPARATOR))
        .withColumns({"depth": size("segments"), "segment": get("segments", 0)})
        .withColumn("is_file", col("depth") == 1)
    )
    sections = _generalise_segments(
        shapes, ["is_file"], min_cardinality, min_section_share, "/{*}"
    )
    shapes_with_section = sections.withColumnRenamed("segment", "section")
    segments = shapes_with_section.select(
        "shape",
        "weight",
        "depth",
        "section",
        posexplode("segments").alias("place", "segment"),
    )
    generalised = _generalise_segments(
        segments,
        ["section", "depth", "place"],
        min_cardinality,
        min_segment_share,
        "{*}",
    )
    text = when(col("place") == 0, col("section")).otherwise(col("segment"))
    sorted_segments = sort_array(collect_list(struct("place", text.alias("text"))))
    templates = generalised.groupBy("shape").agg(
        array_join(sorted_segments["text"], "/").alias("template")
    )
    return masked.join(templates, "shape").select("path", "template")


def endpoint_bursts(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return each learnt template's path count, request count, peak and anomalous window count.

    Paths are weighted by the number of slots in which they were requested, so a flood cannot turn
    its target path into a separate endpoint.
    """
    slots = materialize(slot_counts(requests, url_path("url").alias("path")))
    weights = slots.groupBy("path").agg(F.count("*").alias("weight"))
    templates = materialize(learn_templates(weights))
    count = col("request_count")
    traffic_stats = (
        aggregate_windows(
            slots.join(templates, "path"),
            ["template"],
            "slot_start",
            request_count=SlotAggregate(count),
        )
        .groupBy("template")
        .agg(
            floor_div(F.sum(count), SLOTS_PER_WINDOW).alias("request_count"),
            F.max(count).alias("peak_window_count"),
            count_if(count > threshold).alias("anomalous_windows"),
        )
    )
    path_stats = templates.groupBy("template").agg(
        F.count("*").alias("path_count"), F.min("path").alias("example_path")
    )
    return path_stats.join(traffic_stats, "template")


def _generalise_segments(
    df: DataFrame,
    keys: Sequence[str],
    min_cardinality: int,
    min_share: float,
    wildcard: str,
) -> DataFrame:
    """Replace rare segments in high-cardinality groups with a wildcard, keeping file extensions."""
    segment_stats = with_group_totals(
        df.groupBy(*keys, "segment").agg(F.sum("weight").alias("weight")),
        keys,
        F.count("*").alias("variants"),
        F.sum("weight").alias("place_weight"),
    )
    min_weight = greatest(min_share * col("place_weight"), lit(_MIN_LITERAL_WEIGHT))
    literals = segment_stats.filter(
        (col("variants") < min_cardinality) | (col("weight") >= min_weight)
    )
    lookup = materialize(
        literals.select(*keys, "segment", col("segment").alias("literal"))
    )
    return (
        df.join(lookup, [*keys, "segment"], "left")
        .withColumn(
            "segment",
            coalesce("literal", regexp_replace("segment", _STEM_PATTERN, wildcard)),
        )
        .drop("literal")
    )


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine URL templates so that bursts can be counted per endpoint even when URLs contain IDs."""
    return endpoint_bursts(load_requests(spark, data_dir))
