"""Detect traffic bursts using per-endpoint thresholds.

Endpoints are inferred as route templates that a gateway could match, such as ``/item/*/reviews``,
where a wildcard matches one whole segment. Whether a value stays literal is decided once per
section, depth and position, so a path's template is always its match with the fewest wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from floodgauge.functions.requests import url_path
from floodgauge.operators.groups import with_group_totals
from floodgauge.operators.windows import SlotAggregate, slot_counts, aggregate_windows
from floodgauge.plans.inputs import load_requests
from floodgauge.profiles import THRESHOLD
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, working_folder

_WILDCARD = "*"
# Increasingly strict (min_section_share, min_segment_share). The last keeps only main sections.
_SHARE_THRESHOLDS = ((0.002, 0.1), (0.005, 0.3), (0.009, 0.6), (0.009, 2.0))


def learn_route_templates(
    paths: DataFrame,
    min_section_share: float = 0.002,
    min_segment_share: float = 0.1,
    min_slots: int = 5,
) -> DataFrame:
    """Infer a ``template`` for each distinct ``path`` from its ``requests`` and ``slots`` counts.

    A section (the first segment) stays literal if it has at least ``min_section_share`` of all
    requests; otherwise every segment becomes a wildcard. A later segment stays literal if it occurs
    in at least ``min_slots`` slots and has ``min_segment_share`` of the slot count at its position,
    so a short flood cannot give its target a separate template. Numbers always become wildcards.
    """
    split_paths = paths.withColumns(
        {
            "segments": split("path", "/"),
            "first": col("path").startswith("/").cast("int"),
        }
    ).withColumns({"section": get("segments", col("first")), "depth": size("segments")})
    min_requests = min_section_share * paths.agg(F.sum("requests")).scalar()
    sections = (
        split_paths.filter(_is_named_segment("section"))
        .groupBy("section")
        .agg(F.sum("requests").alias("in_section"))
        .filter(col("in_section") >= min_requests)
    )
    segments = (
        split_paths.join(sections, "section", "left")
        .withColumn("path_id", _path_id())
        .select("*", posexplode("segments").alias("place", "segment"))
        .drop("path", "segments")
    )
    position_keys = ["section", "first", "depth", "place"]
    segment_counts = (
        segments.filter(col("in_section").isNotNull())
        .groupBy(*position_keys, "segment")
        .agg(F.sum("slots").alias("seen"))
    )
    is_frequent = col("seen") >= greatest(
        min_segment_share * col("in_place"), lit(min_slots)
    )
    literals = (
        with_group_totals(
            segment_counts, position_keys, F.sum("seen").alias("in_place")
        )
        .filter(
            (col("place") == col("first"))
            | (_is_named_segment("segment") & is_frequent)
        )
        .select(*position_keys, "segment", col("segment").alias("literal"))
    )
    is_root = col("place") < col("first")
    segment_text = when(is_root, "").otherwise(coalesce("literal", lit(_WILDCARD)))
    sorted_segments = sort_array(
        collect_list(struct("place", segment_text.alias("text")))
    )
    templates = (
        segments.join(literals, [*position_keys, "segment"], "left")
        .groupBy("path_id")
        .agg(array_join(sorted_segments["text"], "/").alias("template"))
    )
    return paths.join(templates, _path_id() == col("path_id")).select(
        "path", "template"
    )


def select_route_templates(
    paths: DataFrame,
    scratch_dir: Location,
    paths_per_template: int = 4,
    template_budget: int = 500,
) -> DataFrame:
    """Return the most specific routes that meet ``template_budget`` or ``paths_per_template``.

    Segments that combine freely, such as product filters, are each frequent at their position and
    would produce one template per path. The thresholds are then tightened so that fewer segments
    stay literal. Paths that differ in depth or in a main section never share a template.
    """
    for min_section_share, min_segment_share in _SHARE_THRESHOLDS:
        routes = materialize(
            learn_route_templates(paths, min_section_share, min_segment_share),
            scratch_dir,
        )
        path_count, template_count = routes.agg(
            F.count("*"), count_distinct("template")
        ).first()
        if template_count <= max(template_budget, path_count / paths_per_template):
            break
    return routes


def detect_endpoint_anomalies(
    requests: DataFrame,
    base_threshold: int = 20,
    multiplier: int = 5,
    max_threshold: int = THRESHOLD,
) -> DataFrame:
    """Return each template's anomalous windows, or its earliest peak window if it has none.

    A template's threshold is ``base_threshold`` plus ``multiplier`` times the lower median request
    count of its non-empty windows, capped at ``max_threshold``.
    """
    count = col("request_count")
    with working_folder(requests.sparkSession) as scratch_dir:
        slots = materialize(
            slot_counts(requests, url_path("url").alias("path")), scratch_dir
        )
        paths = slots.groupBy("path").agg(
            F.sum(count).alias("requests"), F.count("*").alias("slots")
        )
        route_slots = slots.join(
            select_route_templates(materialize(paths, scratch_dir), scratch_dir), "path"
        )
        windows = materialize(
            aggregate_windows(
                route_slots,
                ["template"],
                "slot_start",
                request_count=SlotAggregate(count),
            )
        )
    by_template = Window.partitionBy("template")
    cumulative_windows = F.sum("windows").over(by_template.orderBy(count))
    median = F.min(when(col("past_half"), count))
    thresholds = materialize(
        windows.groupBy("template", count)
        .agg(F.count("*").alias("windows"), F.min("window_start").alias("earliest"))
        .withColumn(
            "past_half", 2 * cumulative_windows >= F.sum("windows").over(by_template)
        )
        .groupBy("template")
        .agg(
            least(base_threshold + multiplier * median, lit(max_threshold)).alias(
                "threshold"
            ),
            max_by("earliest", count).alias("busiest"),
        )
    )
    return (
        windows.join(thresholds, "template")
        .withColumn("is_anomaly", count > col("threshold"))
        .filter(col("is_anomaly") | (col("window_start") == col("busiest")))
        .drop("busiest")
    )


def _is_named_segment(segment_col: str) -> Column:
    return ~col(segment_col).rlike(r"^(\d++|\*)\z")


def _path_id() -> Column:
    """Hash the path to a surrogate key, to avoid copying a long path into every segment row."""
    return unhex(sha2("path", 256))


def endpoint_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where an endpoint far exceeds its baseline, regardless of total site traffic."""
    return detect_endpoint_anomalies(load_requests(spark, data_dir))
