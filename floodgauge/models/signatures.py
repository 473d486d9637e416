"""Learn a short blocking rule for each reported attack.

A clause tests one or two attributes of a request, as in ``subnet = '10.4.7.0/24' AND path = '/'``.
Its shape is the set of attributes it tests. A rule is a list of same-shape clauses, joined by OR.
These clauses are mutually exclusive, so their coverage and costs are additive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product, starmap
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    quote,
    regexp_substr,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from floodgauge.functions.addresses import ipv4_to_long, format_subnet
from floodgauge.functions.numbers import zero_if_null, sum_if
from floodgauge.functions.requests import query_param_names, url_path
from floodgauge.functions.times import timestamp_literal
from floodgauge.operators.events import filter_valid_time_events
from floodgauge.operators.frequent import find_frequent_items
from floodgauge.operators.groups import top_per_group
from floodgauge.operators.labels import label_requests, filter_valid_reports
from floodgauge.operators.networks import with_network
from floodgauge.operators.projection import with_column_once
from floodgauge.plans.inputs import load_networks
from floodgauge.session import small_task_settings
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import load_table

# Request attributes a clause can test. A clause uses at most one attribute from each family.
_ATTRIBUTE_FAMILIES = (
    ("network", "subnet", "ip"),
    ("method",),
    ("section", "path"),
    ("query",),
)
_ATTRIBUTES = tuple(name for family in _ATTRIBUTE_FAMILIES for name in family)
_CLAUSE_SHAPES = tuple(
    shape
    for size in (1, 2)
    for families in combinations(_ATTRIBUTE_FAMILIES, size)
    for shape in product(*families)
)
_ADDRESS_SHAPE_INDICES = [
    i for i, shape in enumerate(_CLAUSE_SHAPES) if shape[0] in _ATTRIBUTE_FAMILIES[0]
]


@dataclass(frozen=True)
class RulePolicy:
    """Scoring penalties and acceptance thresholds for blocking rules.

    A clause's score is its coverage of the report, minus ``collateral_price`` times its false
    positive rate, minus ``condition_price`` per condition. Clauses with a positive score are
    selected greedily until ``target_coverage`` is reached. The report's remaining requests are
    assumed to be benign, so any further clause must score at least half as much as the best one.

    The final rule must cover ``min_coverage`` of the report, match at least ``min_requests``, and
    match at most ``max_ordinary_share`` of benign traffic.
    """

    collateral_price: float = 10.0
    condition_price: float = 0.01
    target_coverage: float = 0.8
    min_coverage: float = 0.3
    min_requests: int = 10
    max_ordinary_share: float = 0.02


def learn_rules(
    requests: DataFrame,
    reports: DataFrame,
    networks: DataFrame,
    policy: RulePolicy = RulePolicy(),
) -> DataFrame:
    """Return the best ``rule`` for each valid report, with its coverage and false positives.

    Rules also block images, so ``requests`` should hold all events with a valid timestamp. Traffic
    outside all reports is treated as benign. Clauses on an address or range are excluded if they
    match trusted requests; ``hits_trusted`` flags rules that match them by method, path or query.
    Reports without an acceptable rule, such as false alarms, get nulls.
    """
    return _fit_rules(requests, reports, networks, policy).drop("clause_ids")


def backtest_rules(
    requests: DataFrame,
    reports: DataFrame,
    networks: DataFrame,
    deployed_at: Column,
    policy: RulePolicy = RulePolicy(),
) -> DataFrame:
    """Fit rules on traffic before ``deployed_at`` and count what each blocks from then on.

    ``deployed_at`` must be a constant timestamp. In-sample results are optimistic, so this checks
    whether a rule generalises. Holdout requests within a valid report are attacks and the rest are
    benign; ``trusted_stopped`` counts trusted requests of both classes. Rules are evaluated
    independently, so a request may count towards several. The two totals cover all holdout traffic.
    """
    is_train = col("event_time") < deployed_at
    train_reports = reports.filter(col("started_at") < deployed_at)
    rules = _fit_rules(requests.filter(is_train), train_reports, networks, policy)
    rule_cols = ["report_id", "kind", "rule", "coverage"]
    clauses = materialize(
        rules.select(*rule_cols, explode("clause_ids").alias("clause_id"))
    )
    class_filters = {"attack": col("is_attack"), "ordinary": ~col("is_attack")}
    blocked_aggs = {
        f"{name}_stopped": sum_if(condition, "requests")
        for name, condition in (class_filters | {"trusted": col("is_trusted")}).items()
    }
    holdout_requests = requests.filter(~is_train)
    with small_task_settings(holdout_requests):
        holdout_groups = _kinds(
            label_requests(holdout_requests, reports), "is_attack", networks
        )
        clause_stats = materialize(
            _with_match_aggregates(clauses, holdout_groups, **blocked_aggs)
        )
    totals = {
        f"{name}_total": holdout_groups.agg(sum_if(condition, "requests")).scalar()
        for name, condition in class_filters.items()
    }
    return (
        clause_stats.groupBy(*rule_cols)
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in blocked_aggs])
        .withColumns(totals | {"deployed_at": deployed_at})
    )


def _fit_rules(
    requests: DataFrame, reports: DataFrame, networks: DataFrame, policy: RulePolicy
) -> DataFrame:
    valid_reports = filter_valid_reports(reports)
    with small_task_settings(requests):
        reported_at = when(col("is_attack"), col("event_time"))
        labelled = label_requests(requests, reports).withColumn(
            "reported_at", reported_at
        )
        groups = _kinds(labelled, "reported_at", networks)
        totals, clauses = _generate_candidate_clauses(
            groups, valid_reports, policy.condition_price
        )
        rules = materialize(
            _select_best_rules(_with_false_positives(clauses, groups), policy)
        )
    return (
        valid_reports.join(totals, "report_id", "left")
        .join(rules, "report_id", "left")
        .select(
            "report_id",
            "kind",
            "rule",
            "conditions",
            zero_if_null("report_requests").alias("report_requests"),
            "matched_requests",
            "coverage",
            "ordinary_requests",
            "ordinary_share",
            "hits_trusted",
            "clause_ids",
        )
    )


def _kinds(requests: DataFrame, label_col: str, networks: DataFrame) -> DataFrame:
    """Count requests by label, IP, method and URL, and add clause attributes (null if absent)."""
    groups = requests.groupBy(label_col, "ip", "method", "url").agg(
        count("*").alias("requests")
    )
    path = url_path("url")
    attributes = {
        "network": col("cidr"),
        "subnet": format_subnet(col("address")),
        "section": concat(regexp_substr(path, lit("^/[^/]+/")), lit("*")),
        "path": path,
        "query": when(col("url").contains("?"), query_param_names("url")),
    }
    return materialize(
        with_column_once(
            with_network(groups, networks), "address", ipv4_to_long(col("ip"))
        )
        .withColumns(attributes)
        .select(label_col, "requests", "is_trusted", *_ATTRIBUTES)
        .withColumn("kind_id", monotonically_increasing_id())
    )


def _clause_id(shape_no: int, shape: tuple[str, ...]) -> Column:
    """Return a request group's clause ID for this shape, or null if a tested attribute is null.

    The ID is a hash of the shape and its values, which keeps long paths out of exploded rows.
    """
    has_attributes = reduce(and_, map(isnotnull, shape))
    return when(has_attributes, xxhash64(lit(shape_no), *map(xxhash64, shape)))


def _clause_ids() -> Column:
    return array(*starmap(_clause_id, enumerate(_CLAUSE_SHAPES)))


def _with_match_aggregates(
    clauses: DataFrame, groups: DataFrame, **aggs: Column
) -> DataFrame:
    """Add aggregates over the request groups that each clause matches; null if it matches none.

    Aggregate before the join, which would otherwise shuffle and sort one row per group and shape,
    and be skewed by common clauses such as ``method = 'GET'``.
    """
    match_stats = (
        groups.withColumn("clause_id", explode(_clause_ids()))
        .filter(col("clause_id").isNotNull())
        .groupBy("clause_id")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    return clauses.join(match_stats, "clause_id", "left")


def _generate_candidate_clauses(
    groups: DataFrame, valid_reports: DataFrame, min_support: float
) -> tuple[DataFrame, DataFrame]:
    """Return each report's request count and the clauses whose coverage exceeds ``min_support``.

    The text of a clause is built from one matching request.
    """

    def build_clause(shape_no: int, shape: tuple[str, ...]) -> Column:
        conditions = [concat(lit(f"{name} = "), quote(name)) for name in shape]
        clause = struct(
            lit(shape_no).alias("shape_no"),
            concat_ws(" AND ", *conditions).alias("clause"),
            lit(len(shape)).alias("conditions"),
        )
        return when(col("item") == _clause_id(shape_no, shape), clause)

    attacks = (
        groups.filter(col("reported_at").isNotNull())
        .select("kind_id", "reported_at", "requests", *_ATTRIBUTES)
        .toDF("row_id", "time", "weight", *_ATTRIBUTES)
    )
    spans = valid_reports.select("report_id", "started_at", "ended_at").toDF(
        "span_id", "first", "last"
    )
    label = coalesce(*starmap(build_clause, enumerate(_CLAUSE_SHAPES)))
    frequent = find_frequent_items(
        attacks, _clause_ids(), label, spans.dropna(), min_support
    )
    renames = {
        "span_id": "report_id",
        "total": "report_requests",
        "item": "clause_id",
        "weight": "matched_requests",
    }
    coverage = (col("matched_requests") / col("report_requests")).alias("coverage")
    clauses = frequent.items.withColumnsRenamed(renames).select(
        *renames.values(), coverage, "label.*"
    )
    return frequent.totals.withColumnsRenamed(renames), materialize(clauses)


def _with_false_positives(clauses: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each clause's false positive count and rate, and whether it matches trusted requests."""
    is_benign = col("reported_at").isNull()
    benign_count = sum_if(is_benign, "requests")
    benign_or_trusted = groups.filter(is_benign | col("is_trusted"))
    clause_stats = _with_match_aggregates(
        clauses,
        benign_or_trusted,
        ordinary_requests=benign_count,
        hits_trusted=F.max("is_trusted"),
    )
    benign_total = greatest(groups.agg(benign_count).scalar(), lit(1))
    return clause_stats.withColumns(
        {
            "hits_trusted": col("hits_trusted").eqNullSafe(True),
            "ordinary_requests": zero_if_null("ordinary_requests"),
            "ordinary_share": zero_if_null(col("ordinary_requests") / benign_total),
        }
    )


def _select_best_rules(clauses: DataFrame, policy: RulePolicy) -> DataFrame:
    """Build one rule per shape from its top-scoring clauses, and keep each report's best rule."""
    coverage = col("coverage")
    fp_rate = col("ordinary_share")
    penalty = policy.collateral_price * fp_rate + policy.condition_price * col(
        "conditions"
    )
    score = coverage - penalty
    blocks_trusted_ip = col("hits_trusted") & col("shape_no").isin(
        _ADDRESS_SHAPE_INDICES
    )
    score_window = Window.partitionBy("report_id", "shape_no").orderBy(
        score.desc(), "clause"
    )
    is_below_target = (
        F.sum(coverage).over(score_window) - coverage < policy.target_coverage
    )
    has_high_score = 2 * score >= first(score).over(score_window)
    is_within_fp_limit = F.sum(fp_rate).over(score_window) <= policy.max_ordinary_share
    sum_cols = ("conditions", "matched_requests", "ordinary_requests", "ordinary_share")
    rules = (
        clauses.filter(
            (score > 0) & (fp_rate <= policy.max_ordinary_share) & ~blocks_trusted_ip
        )
        .withColumn("is_taken", (is_below_target | has_high_score) & is_within_fp_limit)
        .filter("is_taken")
        .groupBy("report_id", "shape_no")
        .agg(
            array_join(sort_array(collect_list("clause")), " OR ").alias("rule"),
            (F.sum("matched_requests") / F.max("report_requests")).alias("coverage"),
            F.max("hits_trusted").alias("hits_trusted"),
            collect_list("clause_id").alias("clause_ids"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .filter(coverage >= policy.min_coverage)
        .filter(col("matched_requests") >= policy.min_requests)
    )
    return top_per_group(rules, ["report_id"], [score.desc(), col("rule")], 1)


def attack_signature_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn short, readable rules that match each reported attack with few false positives."""
    reports = load_table(spark, data_dir, "attack_reports")
    requests = filter_valid_time_events(load_table(spark, data_dir, "request_events"))
    return learn_rules(requests, reports, load_networks(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rules on the earlier half of the reports and backtest them on later traffic."""
    reports = load_table(spark, data_dir, "attack_reports")
    requests = filter_valid_time_events(load_table(spark, data_dir, "request_events"))
    median_end_us = percentile_approx(unix_micros("ended_at"), 0.5)
    (deployed_us,) = (
        filter_valid_reports(reports).agg(zero_if_null(median_end_us) + 1).first()
    )
    networks = load_networks(spark, data_dir)
    return backtest_rules(requests, reports, networks, timestamp_literal(deployed_us))
