"""Streaming rain prediction with periodic retraining on observed rainfall."""

from bisect import bisect_right
from dataclasses import astuple, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_HOUR,
    hour_ending,
    timestamp_literal,
    to_micros,
    period_start,
    add_micros,
)
from gustline.models.logistic import fit_per_group
from gustline.models.rain import (
    FEATURES,
    MIN_OF_EACH_KIND,
    MODEL,
    RainModel,
    predict_with_row_weights,
    build_rain_examples,
)
from gustline.operators.dashboard import HUB_ORDER
from gustline.operators.facts import merge_summaries
from gustline.operators.validation import nullify_invalid_air_measures
from gustline.schemas import FACT_FIELDS, HOUR_KEY, to_ddl
from gustline.sources.tables import create_literal_table
from gustline.streaming.job import MicroBatchJob, Period
from gustline.streaming.routing import SCORED_MESSAGES_SCHEMA
from gustline.workspace import cached, materialize

TRIALS_SCHEMA = f"""
    tried_at timestamp, model_version bigint, promoted boolean, holdout_examples bigint,
    live_loss double, challenger_loss double, {MODEL}"""

_FEATURE_COLUMNS = [
    f"{prefix}_{stat}" for prefix in FEATURES.values() for stat in ("min", "max")
]
_GAUGE_READING_TYPE = (
    "struct<enqueued_utc: timestamp, hub_seq: bigint, rain_total: double>"
)
_OBSERVATIONS_SCHEMA = f"""
    {to_ddl({name: FACT_FIELDS[name] for name in (*HOUR_KEY, *_FEATURE_COLUMNS)})},
    rain_min double, rain_max double, gauge_min {_GAUGE_READING_TYPE}, gauge_max {_GAUGE_READING_TYPE}"""


@dataclass(frozen=True)
class RetrainingSchedule:
    """The retraining interval (`every`), lookback window (`memory`) and holdout window.

    Promotion requires `min_of_each` wet and dry training hours and a log loss improvement of more than `min_gain`.
    """

    every: timedelta = timedelta(hours=12)
    memory: timedelta = timedelta(days=14)
    holdout: timedelta = timedelta(hours=12)
    min_holdout_examples: int = MIN_OF_EACH_KIND
    min_of_each: int = MIN_OF_EACH_KIND
    min_gain: float = 1e-4


@dataclass(frozen=True)
class _ModelDeployment:
    """A versioned model and the time it goes live, in epoch microseconds."""

    since: float
    version: int
    model: RainModel


class SelfTrainingRainScorer(MicroBatchJob):
    """Score each message with the model live at its timestamp, using champion/challenger retraining.

    Messages must arrive in `enqueued_utc` order. The model at `model_path` is version 0. Enqueue time is split
    into retraining intervals (the `term` column). At the start of each interval with messages, a challenger is
    trained on earlier hours and compared with the champion on a holdout set of the most recent hours.
    The winner scores that interval. Scores are therefore independent of micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        stored_hours: DataFrame,
        schedule: RetrainingSchedule = RetrainingSchedule(),
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.first_model = RainModel.load(spark, model_path)
        self.stored_hours = stored_hours
        self.schedule = schedule
        self.observed = self.summary_table(
            "observed",
            _OBSERVATIONS_SCHEMA,
            merge_summaries,
            add_micros("enq_utctime", -MICROS_PER_HOUR),
        )
        self.scores = self.table(
            "rain_scores",
            f"{SCORED_MESSAGES_SCHEMA}, model_version bigint",
            "enqueued_utc",
        )
        self.trials = self.table("trials", TRIALS_SCHEMA, "tried_at")

    def events(self, messages_df: DataFrame) -> DataFrame:
        interval_start = F.unix_micros(
            period_start("enqueued_utc", to_micros(self.schedule.every))
        )
        return messages_df.select(
            "device_id",
            *HUB_ORDER,
            *FEATURES,
            "rain_total",
            interval_start.alias("term"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.observed.upsert(_aggregate_hourly_observations(batch_df), batch_id)
            interval_starts = batch_df.agg(F.sort_array(F.collect_set("term"))).first()[
                0
            ]
            last_trial_at, deployments = self._standing(batch_id)
            if pending_starts := [
                start
                for start in interval_starts
                if last_trial_at is None or start > last_trial_at
            ]:
                deployments += self._hold_trials(
                    pending_starts, deployments[-1], batch_id
                )
            self.scores.write_batch(
                self._scored(batch_df, interval_starts, deployments), batch_id
            )

    def result(self) -> DataFrame:
        """Return the scored messages with the model version used for each."""
        return self.scores.read()

    def training_hours(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return observations for hours ending in the inclusive range, preferring streamed over stored data.

        Streamed rainfall is the counter's increase from the hour's first reading or up to its last, so resets count as dry.
        """
        hour_ends = F.sequence(
            timestamp_literal(start_micros - MICROS_PER_HOUR),
            timestamp_literal(end_micros + MICROS_PER_HOUR),
            F.expr("INTERVAL 1 HOUR"),
        )
        calendar_df = self.spark.range(1).select(
            F.explode(hour_ends).alias("enq_utctime")
        )
        rainfall = F.expr(
            "greatest(rain_max - gauge_min.rain_total, gauge_max.rain_total - rain_min)"
        )
        streamed_df = self.observed.read(
            self.observed.table.partitions_of(calendar_df)
        ).select(
            *HOUR_KEY,
            *_FEATURE_COLUMNS,
            rainfall.cast(FACT_FIELDS["rainfall_hour"]).alias("rainfall_hour"),
        )
        stored_df = self.stored_hours.join(streamed_df, HOUR_KEY, "anti").select(
            streamed_df.columns
        )
        return streamed_df.union(stored_df).filter(
            F.col("enq_utctime").between(
                timestamp_literal(start_micros), timestamp_literal(end_micros)
            )
        )

    def _standing(self, batch_id: int) -> tuple[int | None, list[_ModelDeployment]]:
        """Return the last trial time and the deployment history, which has at most one model per interval."""
        tried_at = F.unix_micros("tried_at")
        promotion = F.when(
            F.col("promoted"),
            F.struct(tried_at, "model_version", *RainModel.__dataclass_fields__),
        )
        trials_df = self.trials.read(before_batch=batch_id)
        last_trial_at, promotions = trials_df.agg(
            F.max(tried_at), F.sort_array(F.collect_list(promotion))
        ).first()
        deployments = [
            _ModelDeployment(since, version, RainModel(*fields))
            for since, version, *fields in promotions
        ]
        return last_trial_at, [
            _ModelDeployment(float("-inf"), 0, self.first_model),
            *deployments,
        ]

    def _hold_trials(
        self, interval_starts: list[int], champion: _ModelDeployment, batch_id: int
    ) -> list[_ModelDeployment]:
        """Evaluate a challenger for each interval, save the results and return the new deployments."""
        hourly_df = self.training_hours(
            interval_starts[0] - to_micros(self.schedule.memory), interval_starts[-1]
        )
        # An example's label is only available once the following hour has ended.
        examples_df = materialize(
            build_rain_examples(hourly_df).withColumn(
                "known_at", F.unix_micros("enq_utctime") + MICROS_PER_HOUR
            )
        )
        challengers = self._challengers(examples_df, interval_starts)
        trials = []
        deployments = []
        for start in interval_starts:
            challenger = challengers.get(start, RainModel(0, 0))
            holdout_df = examples_df.filter(
                F.col("known_at").between(
                    start - to_micros(self.schedule.holdout) + 1, start
                )
            )
            holdout_count, champion_loss, challenger_loss = holdout_df.agg(
                F.count("*"), champion.model.mean_loss(), challenger.mean_loss()
            ).first()
            is_eligible = start in challengers and holdout_count >= max(
                self.schedule.min_holdout_examples, 1
            )
            promoted = (
                is_eligible and challenger_loss < champion_loss - self.schedule.min_gain
            )
            trials.append(
                (
                    timestamp_literal(start),
                    champion.version + 1,
                    promoted,
                    holdout_count,
                    champion_loss,
                    challenger_loss,
                    *astuple(challenger),
                )
            )
            if promoted:
                deployments.append(
                    champion := _ModelDeployment(
                        start, champion.version + 1, challenger
                    )
                )
        self.trials.write_batch(
            create_literal_table(self.spark, TRIALS_SCHEMA, trials), batch_id
        )
        return deployments

    def _challengers(
        self, examples_df: DataFrame, interval_starts: list[int]
    ) -> dict[int, RainModel]:
        """Fit all challengers in shared passes over the data, each on its lookback window minus the holdout."""
        min_age = to_micros(self.schedule.holdout)
        max_age = to_micros(self.schedule.memory) - MICROS_PER_HOUR
        matching_starts = F.filter(
            F.lit(interval_starts),
            lambda start: (start - F.col("known_at")).between(min_age, max_age),
        )
        training_df = examples_df.withColumn("term", F.explode(matching_starts))
        fits = fit_per_group(
            training_df, "term", list(FEATURES), "wet", self.schedule.min_of_each
        ).collect()
        return {
            fit.term: RainModel(fit.examples, fit.positives, *fit.weights, fit.log_loss)
            for fit in fits
        }

    def _scored(
        self,
        batch_df: DataFrame,
        interval_starts: list[int],
        deployments: list[_ModelDeployment],
    ) -> DataFrame:
        champions = {
            start: deployments[
                bisect_right(
                    deployments, start, key=lambda deployment: deployment.since
                )
                - 1
            ]
            for start in interval_starts
        }
        rows = [
            (start, deployment.version, deployment.model.weights())
            for start, deployment in champions.items()
        ]
        models_df = create_literal_table(
            self.spark, "term bigint, model_version bigint, weights array<double>", rows
        )
        return batch_df.join(F.broadcast(models_df), "term").select(
            "*", predict_with_row_weights()
        )


def _aggregate_hourly_observations(messages_df: DataFrame) -> DataFrame:
    """Compute min/max values and first/last rain gauge readings per device-hour. Duplicates have no effect."""
    gauge_reading = F.when(
        F.isnotnull("rain_total"), F.struct(*HUB_ORDER, "rain_total")
    )
    measures = {prefix: name for name, prefix in FEATURES.items()} | {
        "rain": "rain_total",
        "gauge": gauge_reading,
    }
    agg_funcs = {"min": F.min, "max": F.max}
    agg_exprs = (
        agg_func(column).alias(f"{name}_{stat}")
        for name, column in measures.items()
        for stat, agg_func in agg_funcs.items()
    )
    # Even a few out-of-range values would dominate both training and evaluation.
    cleaned_df = nullify_invalid_air_measures(messages_df)
    return cleaned_df.groupBy(
        "device_id", hour_ending("enqueued_utc").alias("enq_utctime")
    ).agg(*agg_exprs)
