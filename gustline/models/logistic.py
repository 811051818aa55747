"""Fit one logistic regression per group of examples, in parallel, using Newton's method.

MLlib fits one model per call, and fitting inside a grouped UDF would send a large group to a single task.
Here, each pass over the examples is a single aggregation that computes every group's loss, gradient and
Hessian. Only these per-group statistics are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Maximum number of groups fitted together, which bounds the data collected and broadcast.
MAX_GROUPS_AT_ONCE = 10_000
MAX_PASSES = 200
# A fit has converged when the next Newton step is expected to reduce the mean log loss by less than this.
TOLERANCE = 1e-7
# Optional frequency weight column: the number of identical examples a row represents.
COPIES = "copies"


def log_loss(log_odds: Column, label: Column) -> Column:
    """Return the negative log likelihood of a boolean label, in a form that cannot overflow."""
    negative_margin = F.when(label, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_per_group(
    examples: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    min_per_class: int = 1,
) -> DataFrame:
    """Fit an unregularised model for every group with at least `min_per_class` examples of each class.

    Returns the group column, `examples`, `positives`, `weights` (intercept first) and `log_loss`. The input is
    scanned once per pass, so cache or checkpoint it. If it has many duplicates, aggregate them into `COPIES`.
    """
    if COPIES not in examples.columns:
        examples = examples.withColumn(COPIES, F.lit(1))
    group_stats = examples.groupBy(group_col).agg(
        F.sum(COPIES).alias("examples"),
        F.sum(F.col(label_col).cast("int") * F.col(COPIES)).alias("positives"),
        F.array(*(_weighted_mean(F.col(name)) for name in feature_cols)).alias(
            "centre"
        ),
    )
    eligible_groups = group_stats.filter(
        F.least("positives", F.col("examples") - F.col("positives")) >= min_per_class
    )
    return _fit_profiled(
        examples,
        eligible_groups.dropna(subset=[group_col]),
        feature_cols,
        label_col,
        depth=0,
    )


def _fit_profiled(
    examples: DataFrame,
    group_stats: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    depth: int,
) -> DataFrame:
    """Fit the groups in `group_stats`, recursively splitting them by hash while they exceed `MAX_GROUPS_AT_ONCE`."""
    table = group_stats.limit(MAX_GROUPS_AT_ONCE + 1).toArrow()
    if table.num_rows > MAX_GROUPS_AT_ONCE:
        in_first_half = F.xxhash64(group_stats.columns[0], F.lit(depth)) < 0
        halves = (
            _fit_profiled(
                examples,
                group_stats.filter(condition),
                feature_cols,
                label_col,
                depth + 1,
            )
            for condition in (in_first_half, ~in_first_half)
        )
        return reduce(DataFrame.unionByName, halves)
    fits = _fit_until_converged(examples, table, feature_cols, label_col)
    weights = pa.array([fit.in_own_units() for fit in fits], pa.list_(pa.float64()))
    losses = pa.array([fit.loss for fit in fits], pa.float64())
    models = (
        table.drop_columns("centre")
        .append_column("weights", weights)
        .append_column("log_loss", losses)
    )
    return examples.sparkSession.createDataFrame(models)


def _fit_until_converged(
    examples: DataFrame,
    group_stats: pa.Table,
    feature_cols: Sequence[str],
    label_col: str,
) -> list["_Fit"]:
    """Iterate until every group's fit converges. Converged groups are excluded from later passes."""
    group_col = group_stats.column_names[0]
    fits = [_Fit.from_base_rate(stats) for stats in group_stats.to_pylist()]
    log_odds, aggregates = _newton_statistics(feature_cols, label_col)
    for _ in range(MAX_PASSES):
        active_indices = [i for i, fit in enumerate(fits) if not fit.finished]
        if not active_indices:
            return fits
        trial_weights = examples.sparkSession.createDataFrame(
            group_stats.select([group_col, "centre"])
            .take(active_indices)
            .append_column("number", pa.array(active_indices))
            .append_column("weights", pa.array([fits[i].trial for i in active_indices]))
        )
        scored = examples.join(F.broadcast(trial_weights), group_col).withColumn(
            "log_odds", log_odds
        )
        for trial_stats in scored.groupBy("number").agg(*aggregates).collect():
            fits[trial_stats.number].advance(trial_stats)
    raise ArithmeticError(f"some models did not converge within {MAX_PASSES} passes")


def _newton_statistics(
    feature_cols: Sequence[str], label_col: str
) -> tuple[Column, list[Column]]:
    """Return the log odds expression for the trial weights, and the loss, gradient and Hessian aggregates."""
    inputs = [
        F.lit(1.0),
        *(F.col(name) - F.col("centre")[i] for i, name in enumerate(feature_cols)),
    ]
    log_odds = reduce(
        add, (F.col("weights")[i] * value for i, value in enumerate(inputs))
    )
    predicted = sigmoid(F.col("log_odds"))
    residual = predicted - F.col(label_col).cast("double")
    curvature = predicted * (1 - predicted)
    upper_triangle = zip(*np.triu_indices(len(inputs)), strict=True)
    return log_odds, [
        _weighted_mean(log_loss(F.col("log_odds"), F.col(label_col))).alias("loss"),
        F.array(*(_weighted_mean(residual * value) for value in inputs)).alias(
            "gradient"
        ),
        F.array(
            *(
                _weighted_mean(curvature * inputs[i] * inputs[j])
                for i, j in upper_triangle
            )
        ).alias("hessian"),
    ]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col(COPIES)) / F.sum(COPIES)


@dataclass
class _Fit:
    """Optimiser state for one group, over mean-centred features."""

    centre: np.ndarray
    best: np.ndarray
    trial: np.ndarray
    loss: float = np.inf
    finished: bool = False

    @classmethod
    def from_base_rate(cls, stats: dict) -> "_Fit":
        initial_weights = np.zeros(len(stats["centre"]) + 1)
        initial_weights[0] = np.log(
            stats["positives"] / (stats["examples"] - stats["positives"])
        )
        return cls(np.array(stats["centre"]), initial_weights, initial_weights)

    def advance(self, trial_stats: Row) -> None:
        """Take a Newton step from the trial weights, or backtrack by halving the last step if the loss increased."""
        if trial_stats.loss > self.loss + TOLERANCE / 100:
            self.trial = (self.trial + self.best) / 2
            return
        self.best, self.loss = self.trial, trial_stats.loss
        gradient = np.array(trial_stats.gradient)
        hessian = np.zeros((len(self.best),) * 2)
        hessian[np.triu_indices_from(hessian)] = trial_stats.hessian
        hessian += np.triu(hessian, 1).T
        # Solving by least squares leaves the weight of a constant or redundant feature unchanged.
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-14)[0]
        self.trial = self.best - step
        self.finished = gradient @ step / 2 < TOLERANCE

    def in_own_units(self) -> np.ndarray:
        return np.concatenate(
            [[self.best[0] - self.best[1:] @ self.centre], self.best[1:]]
        )
