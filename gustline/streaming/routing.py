"""Route the hub's message stream to three sinks: the dashboard, the archive and rain scoring."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gustline.jobs.loading import ArchiveLoader
from gustline.models.rain import RainModel, rain_probability
from gustline.operators.messages import flatten_envelopes
from gustline.schemas import TABLES
from gustline.sources.archive import HUB_FIELDS, build_archive_sink, read_messages
from gustline.sources.serving import Target, open_serving_table
from gustline.sources.tables import column_names
from gustline.streaming.clustering import unsorted_writes
from gustline.streaming.job import MicroBatchJob, Period, RunningJob, StreamJob

_SCORING_FEED_SCHEMA = """
    hub_seq bigint, device_id string, enqueued_utc timestamp, temp_out double, hum_out bigint, abs_pres double"""
FEED_SCHEMAS = {
    "hot": f"{_SCORING_FEED_SCHEMA}, wind_avg double, wind_gust double, rain_total double",
    "scoring": _SCORING_FEED_SCHEMA,
}
SCORED_MESSAGES_SCHEMA = f"hub_seq bigint, {TABLES['rain_scores']}"


class MessageArchiver(StreamJob):
    """Archive each full message as a JSON line, partitioned by the UTC hour in which it was enqueued.

    Set `clustered` if `clustering.is_clustered` is true for the stream's files. Each task then writes the messages
    it reads, avoiding a shuffle and a sort. The stored rows are the same either way.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Period = "day",
        clustered: bool = False,
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.clustered = clustered

    @property
    def archive_root(self) -> str:
        """Root directory of the hourly partitions that the load jobs read."""
        return f"{self.root}/archive"

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "archive": build_archive_sink(
                flatten_envelopes(messages), self.archive_root, self.clustered
            )
        }

    def start(self, *streams: DataFrame, every: str | None = None) -> RunningJob:
        with ExitStack() as conf_stack:
            if self.clustered:
                conf_stack.enter_context(unsorted_writes(self.spark))
            running_job = super().start(*streams, every=every)
            running_job.on_stop.push(conf_stack.pop_all())
        return running_job

    def result(self) -> DataFrame:
        """Return the archived messages with their partition directories."""
        return read_messages(self.spark, self.archive_root).drop(
            *column_names(HUB_FIELDS)
        )


class MessageRouter(MessageArchiver):
    """Write every message to the archive, and to the hot and scoring feeds that downstream jobs consume.

    Each sink has its own query and checkpoint, so a slow archive does not block the dashboard.
    """

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        sinks = super().sinks(messages)
        for name, schema in FEED_SCHEMAS.items():
            sinks[name] = self.file_sink(
                name,
                messages.select(column_names(schema)),
                "enqueued_utc",
                self.clustered,
            )
        return sinks

    def feed(self, name: str) -> DataFrame:
        """Read the `hot` or `scoring` feed as a stream. The router must have been started at least once."""
        return self.follow_file_sink(name, FEED_SCHEMAS[name])

    def result(self) -> DataFrame:
        """Return the union of all three outputs, labelled by `sink`."""
        outputs = {
            name: self.read_file_sink(name, schema).drop("period")
            for name, schema in FEED_SCHEMAS.items()
        }
        archived = read_messages(self.spark, self.archive_root)
        outputs["archive"] = archived.select(
            *outputs["hot"].columns, "temp_in", "message_id"
        )
        labelled = (
            df.select(F.lit(name).alias("sink"), "*") for name, df in outputs.items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            labelled,
        )


class RainScorer(MicroBatchJob):
    """Score each message with the model saved at `model_path` and append it to the `rain_scores` table.

    The table is stored in `target`, which defaults to the job's root. Only one scorer may ever write to a target.
    Set `clustered` to skip the shuffle if each input file falls within a single day, as in a router's feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        target: Target | None = None,
        partition_by: Period = "day",
        clustered: bool = False,
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.model = RainModel.load(spark, model_path)
        self.scores = open_serving_table(
            spark,
            target or root,
            "rain_scores",
            SCORED_MESSAGES_SCHEMA,
            "enqueued_utc",
            batched=True,
            clustered=clustered,
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return rain_probability(
            messages.select(column_names(_SCORING_FEED_SCHEMA)), self.model
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.scores.write_batch(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the scored messages."""
        return self.scores.read()


class ArchiveFollower(MicroBatchJob):
    """Run the hourly load on new files from a `stream_lines` stream, so late-arriving rows update their hours."""

    def __init__(self, spark: SparkSession, root: str, target: Target) -> None:
        super().__init__(spark, root)
        self.loader = ArchiveLoader(spark, target)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.loader.load_lines(batch)

    def result(self) -> DataFrame:
        """Return the current hourly records from the serving table."""
        return self.loader.history.current()
