"""Predict the probability of rain in the next hour from temperature, humidity and pressure."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, add_micros, utc_day
from gustline.functions.weather import midpoint
from gustline.models.logistic import COPIES, sigmoid, fit_per_group, log_loss
from gustline.operators.sites import with_station_setting
from gustline.schemas import HOUR_KEY
from gustline.sources.tables import create_single_row_table
from gustline.workspace import materialize

# Feature columns are named after the message fields, so the same expression scores both examples and messages.
FEATURES = {"temp_out": "temp", "hum_out": "humidity", "abs_pres": "air_pressure"}
WEIGHTS = ["intercept", "temp_weight", "humidity_weight", "pressure_weight"]
MODEL = f"examples bigint, wet_examples bigint, {', '.join(f'{name} double' for name in WEIGHTS)}, log_loss double"
MIN_OF_EACH_KIND = 20
MAX_ITERATIONS = 500

# The backtest trains on features rounded to these step sizes, which roughly match sensor accuracy.
BACKTEST_STEPS = {"temp_out": 1.0, "hum_out": 2.0, "abs_pres": 1.0}


def build_rain_examples(hours: DataFrame) -> DataFrame:
    """Build examples from each hour's range midpoints, labelled `wet` if the device recorded rain in the next hour."""
    next_record = F.lead(F.struct("enq_utctime", "rainfall_hour")).over(
        Window.partitionBy("device_id").orderBy("enq_utctime")
    )
    is_next_hour = F.col("following.enq_utctime") == add_micros(
        "enq_utctime", MICROS_PER_HOUR
    )
    return (
        hours.withColumn("following", next_record)
        .select(
            *HOUR_KEY,
            *(midpoint(metric).alias(name) for name, metric in FEATURES.items()),
            F.when(is_next_hour, F.col("following.rainfall_hour") > 0).alias("wet"),
        )
        .dropna()
    )


@dataclass(frozen=True)
class RainModel:
    """A logistic regression on unscaled features. Weights are `None` unless the training data had both classes."""

    examples: int
    wet_examples: int
    intercept: float | None = None
    temp_weight: float | None = None
    humidity_weight: float | None = None
    pressure_weight: float | None = None
    log_loss: float | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> "RainModel":
        """Fit by maximum likelihood, without regularisation."""
        examples = materialize(examples.select(*FEATURES, "wet"))
        num_examples, num_wet = examples.agg(F.count("*"), F.count_if("wet")).first()
        if num_wet in (0, num_examples):
            return cls(num_examples, num_wet)
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples)
        lr_model = LogisticRegression(maxIter=MAX_ITERATIONS).fit(
            vectors.withColumn("label", F.col("wet").cast("int"))
        )
        if lr_model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the rain model did not converge within {MAX_ITERATIONS} iterations"
            )
        model = cls(
            num_examples,
            num_wet,
            lr_model.intercept,
            *map(float, lr_model.coefficients.toArray()),
        )
        return replace(model, log_loss=examples.agg(model.mean_loss()).first()[0])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RainModel":
        """Load a model written by `save`."""
        return cls(*spark.read.schema(MODEL).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. Fails if `path` already exists."""
        self.as_table(spark).write.parquet(path)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        return create_single_row_table(spark, MODEL, astuple(self))

    def weights(self) -> list[float]:
        """Return the intercept and coefficients, falling back to a smoothed base-rate model if none were fitted."""
        if self.intercept is None:
            return [
                math.log(
                    (self.wet_examples + 0.5)
                    / (self.examples - self.wet_examples + 0.5)
                ),
                0.0,
                0.0,
                0.0,
            ]
        return [float(getattr(self, name)) for name in WEIGHTS]

    def log_odds(self) -> Column:
        """Return the log odds of rain for a message or example."""
        return _linear_predictor(self.weights())

    def mean_loss(self) -> Column:
        """Return an aggregate expression for the model's mean log loss on examples."""
        return F.avg(log_loss(self.log_odds(), F.col("wet")))


def rain_probability(messages: DataFrame, model: RainModel) -> DataFrame:
    """Add `rain_probability` in percent, null if any input is null. Uses only column arithmetic, so works on streams."""
    return messages.withColumn("rain_probability", sigmoid(model.log_odds()) * 100)


def predict_with_row_weights() -> Column:
    """Return the rain probability in percent, using the model in each row's `weights` array."""
    return (
        sigmoid(_linear_predictor([F.col("weights")[i] for i in range(len(WEIGHTS))]))
        * 100
    ).alias("rain_probability")


def district_models(
    examples: DataFrame, stations: DataFrame, min_per_class: int = MIN_OF_EACH_KIND
) -> DataFrame:
    """Fit one model for each district that has enough wet and dry examples."""
    with_district = with_station_setting(examples, stations, "district").dropna(
        subset=["district"]
    )
    models = fit_per_group(
        materialize(with_district.select("district", *FEATURES, "wet")),
        "district",
        list(FEATURES),
        "wet",
        min_per_class,
    )
    weights = (F.col("weights")[i].alias(name) for i, name in enumerate(WEIGHTS))
    return models.select(
        "district",
        "examples",
        F.col("positives").alias("wet_examples"),
        *weights,
        "log_loss",
    )


def backtest(examples: DataFrame, min_per_class: int = MIN_OF_EACH_KIND) -> DataFrame:
    """Run an expanding-window backtest, scoring each UTC month with a model trained only on earlier months.

    All monthly models are fitted in the same passes, each on cumulative counts per combination of rounded features.
    Weather values have a limited range, which bounds those combinations, so the work per month does not grow with
    fleet size or history length. The number of models is bounded by the number of calendar months.
    """
    with_month = materialize(
        examples.withColumn("month", F.trunc(utc_day("enq_utctime"), "month"))
    )
    models = fit_per_group(
        materialize(cumulative_example_counts(with_month)),
        "test_month",
        list(FEATURES),
        "wet",
        min_per_class,
    )
    return (
        with_month.withColumnRenamed("month", "test_month")
        .join(F.broadcast(models), "test_month")
        .select(
            *HOUR_KEY,
            "test_month",
            "wet",
            (F.col("positives") * 100 / F.col("examples")).alias("base_percent"),
            predict_with_row_weights(),
        )
    )


def cumulative_example_counts(examples: DataFrame) -> DataFrame:
    """For each `month` (as `test_month`), count the `copies` of each rounded example across all earlier months."""
    rounded_features = [
        (F.rint(F.col(name) / step) * step).alias(name)
        for name, step in BACKTEST_STEPS.items()
    ]
    month_window = Window.partitionBy(*FEATURES, "wet").orderBy("month")
    counts = examples.groupBy(*rounded_features, "wet", "month").count()
    counts = counts.withColumns(
        {
            COPIES: F.sum("count").over(month_window),
            "next": F.lead("month").over(month_window),
        }
    )
    # A cumulative count applies to test months after its own, up to and including the month of its next update.
    months = F.lit(examples.agg(F.collect_set("month")).first()[0]).cast("array<date>")
    test_months = F.filter(
        months,
        lambda month: (month > F.col("month")) & (month <= F.coalesce("next", month)),
    )
    return counts.select(
        F.explode(test_months).alias("test_month"), *FEATURES, "wet", COPIES
    )


def backtest_report(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and the base rate for each test month, on the percent scale."""
    actual_percent = F.col("wet").cast("int") * 100
    return predictions.groupBy("test_month").agg(
        F.count("*").alias("examples"),
        F.avg((F.col("rain_probability") - actual_percent) ** 2).alias("model_error"),
        F.avg((F.col("base_percent") - actual_percent) ** 2).alias("baseline_error"),
    )


def _linear_predictor(weights: Sequence[float | Column]) -> Column:
    intercept, *coefficients = weights
    return sum(
        (
            F.col(name) * coefficient
            for name, coefficient in zip(FEATURES, coefficients, strict=True)
        ),
        F.lit(intercept),
    )
