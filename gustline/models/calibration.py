"""Calibrate another model's predicted rain probabilities (in percent) against observed rain frequencies."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.lookup import join_lookup_table
from gustline.operators.timeline import Timeline, nearest
from gustline.workspace import materialize

RAW_PROBABILITY_COL = "rain_probability"
CALIBRATED_PROBABILITY_COL = "calibrated_probability"


def fit_calibration(outcomes: DataFrame) -> DataFrame:
    """Fit an isotonic regression to the outcome counts per raw probability and add `calibrated_probability`.

    The fit uses one weighted point per raw probability: about a thousand, regardless of the number of scores.
    """
    outcome_counts = materialize(outcomes)
    if outcome_counts.isEmpty():
        return outcome_counts.withColumn(
            CALIBRATED_PROBABILITY_COL, F.lit(None).cast("double")
        )
    training = outcome_counts.withColumn(
        "label", F.col("wet_cases") * 100 / F.col("cases")
    )
    model = IsotonicRegression(
        featuresCol=RAW_PROBABILITY_COL,
        weightCol="cases",
        predictionCol=CALIBRATED_PROBABILITY_COL,
    ).fit(training)
    return model.transform(outcome_counts)


def apply_calibration(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add `calibrated_probability` to scores using a saved mapping, without refitting.

    Values are linearly interpolated between mapping points and clamped to the nearest endpoint outside their range.
    """
    points = mapping.select(
        RAW_PROBABILITY_COL,
        F.struct(
            F.col(RAW_PROBABILITY_COL).alias("x"),
            F.col(CALIBRATED_PROBABILITY_COL).alias("y"),
        ).alias("point"),
    )
    probabilities = materialize(
        scores.select(RAW_PROBABILITY_COL)
        .dropna()
        .distinct()
        .join(points, RAW_PROBABILITY_COL, "full")
    )
    with_neighbours = Timeline.fit(
        probabilities, [], [RAW_PROBABILITY_COL]
    ).look_around(
        probabilities,
        back={"below": nearest("point")},
        ahead={"above": nearest("point")},
    )
    interpolated = F.expr(
        f"below.y + (above.y - below.y) * ({RAW_PROBABILITY_COL} - below.x) / (above.x - below.x)"
    )
    lookup = materialize(
        with_neighbours.select(
            RAW_PROBABILITY_COL,
            F.coalesce("point.y", interpolated, "below.y", "above.y").alias(
                CALIBRATED_PROBABILITY_COL
            ),
        )
    )
    salted = scores.withColumn("_row", F.xxhash64(*scores.columns))
    return join_lookup_table(
        salted, lookup, [RAW_PROBABILITY_COL], spread_by="_row"
    ).select(*scores.columns, CALIBRATED_PROBABILITY_COL)
