"""Score streaming windows with an attack model trained on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log, log1p

from floodgauge.functions.requests import url_path
from floodgauge.models.features import outcome_tallies, variety, distinct_sketch_tallies
from floodgauge.models.scoring import fit_scorer, load_scorer, with_score
from floodgauge.operators.labels import label_windows, reported_ranges
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.windows import SlotAggregate, aggregate_windows
from floodgauge.plans.inputs import load_requests
from floodgauge.profiles import CURRENT
from floodgauge.sources.batch_table import BatchTable
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.tables import load_table
from floodgauge.streaming.detector import stream_sliding_counts, stream_watermark
from floodgauge.streaming.playback import replay_job_by_delivery
from floodgauge.streaming.runner import TopicJob


def train_live_model(requests: DataFrame, reports: DataFrame, model_path: str) -> None:
    """Fit and save a model using only features that a stream can compute incrementally."""
    windows = label_windows(
        aggregate_windows(requests, **_feature_tallies()), reported_ranges(reports)
    )
    fit_scorer(windows, _features(), model_path)


def score_stored_windows(requests: DataFrame, model_path: str) -> DataFrame:
    """Batch-score each window with the saved model. Scores match those of the streaming job."""
    windows = aggregate_windows(requests, **_feature_tallies())
    scored_windows = with_score(windows, _features(), load_scorer(model_path))
    return scored_windows.select("window_start", "request_count", "score")


class AttackScores(TopicJob):
    """Logs the score of every window updated by a micro-batch."""

    output_mode = "update"
    keeps_windows = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_path: str,
        delay_s: int = CURRENT.watermark_s,
    ):
        self._model = load_scorer(model_path)
        self._features = _features()
        self._delay_s = delay_s
        self._changes = BatchTable(
            Location(spark, output),
            "window_start timestamp, request_count bigint, score double",
        )

    def select(self, messages: DataFrame) -> DataFrame:
        aggregates = _feature_tallies()
        requests = counted_messages(messages, "ip", "method", "status").select(
            "event_time", *[agg.value.alias(name) for name, agg in aggregates.items()]
        )
        agg_exprs = [agg.gathered(name).alias(name) for name, agg in aggregates.items()]
        return stream_sliding_counts(
            stream_watermark(requests, self._delay_s), *agg_exprs
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.write(with_score(batch_df, self._features, self._model), batch_id)

    def read(self) -> DataFrame:
        """Return the latest count and score for each window."""
        return self._changes.newest("window_start")


def _feature_tallies() -> dict[str, SlotAggregate]:
    return {
        **outcome_tallies(),
        **distinct_sketch_tallies("clients", col("ip")),
        **distinct_sketch_tallies("paths", url_path("url")),
    }


def _features() -> list[Column]:
    request_count = col("request_count")
    return [
        log(request_count),
        variety("clients"),
        variety("paths"),
        *[log1p(name) for name in outcome_tallies()],
        *[col(name) / request_count for name in outcome_tallies()],
    ]


def stream_attack_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attack model on historical requests and score the recorded topic's windows."""
    result_dir = create_result_dir(spark)
    model_path = (result_dir / "model").path
    reports = load_table(spark, data_dir, "attack_reports")
    train_live_model(load_requests(spark, data_dir), reports, model_path)
    job = AttackScores(spark, (result_dir / "scores").path, model_path)
    return replay_job_by_delivery(job, load_table(spark, data_dir, "topic_messages"))
