"""Timelines give the results of a plain window, and spread a busy key over many slices."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gustline.operators.timeline import SLICE, Timeline, highest, lowest, nearest, total
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("keys", [["key"], ["key", "part"], []])
def test_every_fold_matches_a_loop_in_both_directions(spark, sliced, keys):
    random = Random(3)
    rows = [
        {
            "key": random.choice("aaaabcd"),
            "part": random.randrange(2),
            "time": random.randrange(5),
            "id": number,
            "value": random.choice([None, None, None, random.randrange(-9, 9)]),
        }
        for number in range(200)
    ]
    frame = spark.createDataFrame(
        rows, "key string, part int, time int, id int, value bigint"
    )
    timeline = Timeline.fit(frame, keys, ["time", "id"])
    assert timeline.cuts is not None
    folds = {fold.__name__: fold("value") for fold in (total, highest, lowest, nearest)}
    ahead = {f"{name}_ahead": fold for name, fold in folds.items()}

    def folded(others: list[dict]) -> tuple:
        seen = [row["value"] for row in others if row["value"] is not None]
        return (
            sum(seen),
            max(seen, default=None),
            min(seen, default=None),
            seen[-1] if seen else None,
        )

    expected = []
    for row in rows:
        group = [other for other in rows if all(other[key] == row[key] for key in keys)]
        group.sort(key=lambda other: (other["time"], other["id"]))
        place = group.index(row)
        expected.append((row["id"], *folded(group[:place]), *folded(group[:place:-1])))
    found = timeline.look_around(frame, folds, ahead).select("id", *folds, *ahead)
    assert_same_rows(map(tuple, found.collect()), expected)


def test_a_key_with_a_third_of_all_rows_in_one_instant_is_spread(spark, sliced):
    rows = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 997) AS key", "0 AS time"
    )
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        timeline = Timeline.fit(rows, ["key"], ["time", "id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
    counted = timeline.look_back(rows, before=total(F.lit(1)))
    assert counted.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 2_500
    assert counted.filter("key = -1 AND before * 3 != id").isEmpty()


def test_a_small_input_is_not_cut(spark):
    assert (
        Timeline.fit(
            spark.range(1000).withColumn("key", F.lit(1)), ["key"], ["id"]
        ).cuts
        is None
    )
