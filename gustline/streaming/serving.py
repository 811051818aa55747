"""End-to-end pipeline from the hub to the serving layer, run as a single job.

hub ──► router ─┬─► hot feed ─────► tiles
                ├─► scoring feed ─► scorer ──────► rain_scores
                └─► JSON archive ─► hourly load ─► hourly_history ─► views
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import hour_ending
from gustline.schemas import HOUR_KEY
from gustline.sources.archive import stream_lines
from gustline.sources.serving import Target
from gustline.streaming.dashboard import LiveTiles
from gustline.streaming.job import Period, RunningJob
from gustline.streaming.routing import ArchiveFollower, MessageRouter, RainScorer


class HubToServing(MessageRouter):
    """Run the router and its three downstream jobs, each with its own checkpoint.

    Both serving tables are stored in `target`, which defaults to the job's root. `views` holds the names of the
    period views once the job has started.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        target: Target | None = None,
        view_prefix: str = "weather",
        partition_by: Period = "day",
        clustered: bool = False,
    ) -> None:
        super().__init__(spark, root, partition_by, clustered)
        self.tiles = LiveTiles(spark, f"{root}/tiles", partition_by)
        self.scorer = RainScorer(
            spark,
            f"{root}/scorer",
            model_path,
            target or root,
            partition_by,
            clustered=True,
        )
        self.hourly = ArchiveFollower(spark, f"{root}/hourly", target or root)
        self.view_prefix = view_prefix
        self.views: dict[str, str] = {}

    def start(self, messages: DataFrame, every: str | None = None) -> RunningJob:
        """Start all six queries. In a catch-up run, downstream jobs wait for the router to avoid missing its output."""
        self.views = self.hourly.loader.history.create().publish_views(self.view_prefix)
        with ExitStack() as cleanup_stack:
            running_job = cleanup_stack.enter_context(
                super().start(messages, every=every)
            )
            if every is None:
                running_job.wait()
                running_job.stop()
            inputs = {
                self.tiles: self.feed("hot"),
                self.scorer: self.feed("scoring"),
                self.hourly: stream_lines(self.spark, self.archive_root),
            }
            for downstream_job, stream in inputs.items():
                running_job.queries += downstream_job.start(stream, every=every).queries
            cleanup_stack.pop_all()
        return running_job

    def result(self) -> DataFrame:
        """Return one row per device and hour, with its rain score aggregates and the device's tile temperature."""
        scores_by_hour = self.scorer.result().groupBy(
            "device_id", hour_ending("enqueued_utc").alias("enq_utctime")
        )
        score_stats = scores_by_hour.agg(
            F.count("*").alias("messages"),
            F.count("rain_probability").alias("scored"),
            F.avg("rain_probability").alias("mean_probability"),
        )
        hourly_facts = self.hourly.result().select(
            *HOUR_KEY, "rainfall_hour", "temp_min", "temp_max"
        )
        tiles = self.tiles.result().select(
            "device_id", F.col("temp_out").alias("tile_temp")
        )
        return (
            hourly_facts.join(score_stats, HOUR_KEY, "full")
            .fillna(0, ["messages", "scored"])
            .join(tiles, "device_id", "left")
        )
