"""Skew-resistant running aggregates over each device's rows.

A window partitioned by device creates a straggler task when one device sends a large share of all rows.
A `Timeline` salts such hot keys with a slice number that increases with the sort order. Windows then run
per slice, and the contribution of earlier or later slices is joined in as one pre-aggregated row per slice.
Slice boundaries use the full sort key, so a burst with a single timestamp is split as evenly as steady
traffic. Slicing only affects partitioning: results match those of an unsalted window.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column, prevent_pushdown
from gustline.workspace import cached, materialize

# Minimum rows per slice. A key is hot if its slices would fill more than one shuffle partition.
MIN_SLICE_ROWS_SETTING = "spark.gustline.minSliceRows"
MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 4
MIN_PARTITIONS = 8
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per slice and then merged.

    `aggregate` reduces values, and `combine` merges a partial result over nearer rows with one over farther rows.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum of an integer, or a running count of rows matching a condition; 0 if there are none."""
    return RunningAggregate(
        as_column(value).cast("bigint"),
        F.sum,
        lambda near, far: F.zeroifnull(near) + F.zeroifnull(far),
    )


def highest(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def lowest(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, F.least)


def nearest(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null value in row order."""
    return RunningAggregate(
        as_column(value),
        lambda values: F.last(values, True),
        F.coalesce,
        depends_on_order=True,
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points of the hot keys, as one sorted array of key and order values, and a cheap prefilter for their rows."""

    positions: Column
    count: int
    may_be_busy: Column


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys`, which must be non-null, and ordered by `order`, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Choose slice boundaries for the hot keys from a row count and a small sample of the key columns.

        `df` only needs the same distribution as the data to be processed, so pass the cheapest source:
        an unfiltered table is counted from its file footers alone. Regardless of input size, there are at
        most about `MAX_SLICES` boundaries.
        """
        spark, row_count = df.sparkSession, df.count()
        slice_rows = _rows_per_slice(spark, row_count)
        if row_count <= SLICES_PER_PARTITION * slice_rows:
            return cls(keys, order)
        slice_samples = min(SAMPLES_PER_SLICE, slice_rows)
        key_window = Window.partitionBy(*keys)
        boundaries_df = (
            df.select(*keys, *order)
            .sample(slice_samples / slice_rows, seed=0)
            .withColumns(
                {
                    "_rank": F.row_number().over(key_window.orderBy(*order)),
                    "_size": F.count("*").over(key_window),
                }
            )
            .filter(
                (F.col("_rank") % slice_samples == 0)
                & (F.col("_size") >= SLICES_PER_PARTITION * slice_samples)
            )
            .agg(
                F.sort_array(F.collect_set(F.struct(*keys, *order))).alias("positions")
            )
        )
        # Collect the boundaries to the driver so that slicing is deterministic across plan branches and retries.
        boundaries_table = boundaries_df.toArrow()
        positions = boundaries_table["positions"][0].values
        if not len(positions):
            return cls(keys, order)
        hot_key_filter = (
            F.col(keys[0]).isin(positions.field(0).unique().to_pylist())
            if keys
            else F.lit(True)
        )
        return cls(
            keys,
            order,
            SliceBoundaries(
                spark.createDataFrame(boundaries_table, boundaries_df.schema).scalar(),
                len(positions),
                hot_key_filter,
            ),
        )

    def sliced_once(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Slice and cache `df` if there are hot keys, since each chained `look_*` call then rereads it."""
        return nullcontext(df) if self.cuts is None else cached(self._sliced(df))

    def look_back(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the group's rows strictly before each row."""
        return self.look_around(df, back=aggregates, ahead={})

    def look_ahead(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the group's rows strictly after each row."""
        return self.look_around(df, back={}, ahead=aggregates)

    def look_around(
        self,
        df: DataFrame,
        back: Mapping[str, RunningAggregate],
        ahead: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Aggregate in both directions in one shuffle. The slice column is kept so later calls need no shuffle."""
        specs = [
            _Look(name, aggregate, ahead=False) for name, aggregate in back.items()
        ]
        specs += [
            _Look(name, aggregate, ahead=True) for name, aggregate in ahead.items()
        ]
        if self.cuts is None:
            windowed = df.withColumns(
                {spec.name: spec.over_rows(self.keys, self.order) for spec in specs}
            )
            return windowed.withColumns(
                {spec.name: spec.including(F.lit(None)) for spec in specs}
            )
        sliced = df if SLICE in df.columns else self._sliced(df)
        salted_keys = [*self.keys, SLICE]
        return (
            sliced.withColumns(
                {spec.name: spec.over_rows(salted_keys, self.order) for spec in specs}
            )
            .join(F.broadcast(self._carried(sliced, specs)), salted_keys, "left")
            .withColumns(
                {spec.name: spec.including(F.col(spec.carry)) for spec in specs}
            )
            .drop(*(spec.carry for spec in specs))
        )

    def number_runs(
        self,
        df: DataFrame,
        name: str,
        lag_col: ColumnOrName,
        is_run_start: Callable[[Column], Column],
    ) -> DataFrame:
        """Number runs of consecutive rows, starting from 1.

        `is_run_start` receives the last non-null `lag_col` value before each row, or null on a group's first row.
        """
        with_previous = self.look_back(df, _previous=nearest(lag_col))
        with_start_flags = with_previous.withColumn(
            "_begins", is_run_start(F.col("_previous")).cast("bigint")
        )
        with_counts = self.look_back(with_start_flags, _runs_before=total("_begins"))
        with_run_ids = with_counts.withColumn(
            name, F.col("_runs_before") + F.col("_begins")
        )
        return with_run_ids.drop("_previous", "_begins", "_runs_before")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the number of boundaries at or before each row, using binary search on candidate hot keys only."""
        sort_key = F.struct(*self.keys, *self.order)
        df = df.withColumn(SLICE, F.when(self.cuts.may_be_busy, 0))
        for power in reversed(range(self.cuts.count.bit_length())):
            reached_boundary = (
                F.get(self.cuts.positions, F.col(SLICE) + (2**power - 1)) <= sort_key
            )
            df = df.withColumn(
                SLICE,
                prevent_pushdown(
                    F.col(SLICE) + F.when(reached_boundary, 2**power).otherwise(0)
                ),
            )
        return df

    def _carried(self, sliced: DataFrame, specs: list["_Look"]) -> DataFrame:
        """Compute the partial aggregates carried into each slice of a hot key from its other slices.

        Only rows of candidate hot keys are read. The result has one row per slice, so it is safe to broadcast.
        """
        partials = (
            sliced.filter(self.cuts.may_be_busy)
            .groupBy(*self.keys, SLICE)
            .agg(*(spec.summary(F.struct(*self.order)) for spec in specs))
            .withColumns({spec.carry: spec.over_slices(self.keys) for spec in specs})
            .withColumn("_slices", F.count("*").over(Window.partitionBy(*self.keys)))
        )
        # Checkpoint to truncate the lineage, or each later `look_*` call would replan all earlier ones twice.
        return materialize(partials.filter(F.col("_slices") > 1).drop("_slices"))


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target slice size, chosen so that a few slices fill one shuffle partition."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        MIN_PARTITIONS,
    )
    num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    return max(
        row_count // num_slices,
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
    )


@dataclass(frozen=True)
class _Look:
    """A running aggregate with its window direction and output column name."""

    name: str
    fold: RunningAggregate
    ahead: bool

    @property
    def carry(self) -> str:
        return f"_carried_{self.name}"

    def over_rows(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return self._along(self.fold.value, keys, order)

    def over_slices(self, keys: Sequence[str]) -> Column:
        return self._along(F.col(self.carry), keys, [SLICE])

    def including(self, carried_value: Column) -> Column:
        return self.fold.combine(F.col(self.name), carried_value)

    def summary(self, sort_key: Column) -> Column:
        """Return the expression that aggregates a whole slice."""
        value = self.fold.value
        if not self.fold.depends_on_order:
            return self.fold.aggregate(value).alias(self.carry)
        agg_fn = F.min_by if self.ahead else F.max_by
        return agg_fn(value, F.when(value.isNotNull(), sort_key)).alias(self.carry)

    def _along(
        self, value: Column, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Reverse the sort order to look ahead, because Spark recomputes a shrinking frame for every row.
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.ahead else F.asc, order)
        )
        return self.fold.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
