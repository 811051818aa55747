"""Ingestion jobs that validate incoming archive files and deduplicate the hub's message stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.archive_paths import parse_partition_hour
from gustline.functions.clock import timestamp_literal, parse_local_time, ntz_to_micros
from gustline.operators.dashboard import HUB_ORDER
from gustline.operators.lines import BLANK, GOOD, validate_lines
from gustline.schemas import ARCHIVED_MESSAGE, TABLES
from gustline.streaming.job import MicroBatchJob, Period
from gustline.workspace import cached

# A year outside this range means the device clock has not been set.
PLAUSIBLE_YEARS = (2000, 2099)


class ArchiveIngest(MicroBatchJob):
    """Append valid lines from a `stream_lines` stream to a typed table and quarantine invalid ones."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.messages = self.table(
            "messages", f"file_path string, {ARCHIVED_MESSAGE}", "enqueued_utc"
        )
        quarantine_schema = "file_path string, outcome string, raw_line string"
        self.quarantine = self.table(
            "quarantine", quarantine_schema, _coalesce_to_epoch(parse_partition_hour())
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("outcome") == GOOD
        validated_df = validate_lines(batch_df).withColumn(
            "raw_line", F.when(~is_valid, F.col("line_text"))
        )
        with cached(validated_df.drop("line_text")) as lines_df:
            self.messages.write_batch(lines_df.filter(is_valid), batch_id)
            self.quarantine.write_batch(
                lines_df.filter(~F.col("outcome").isin(GOOD, BLANK)), batch_id
            )

    def result(self) -> DataFrame:
        """Return the union of valid and quarantined records, with one row per non-blank line."""
        valid_df = self.messages.read()
        labelled_df = valid_df.select(
            "file_path", F.lit(GOOD).alias("outcome"), *valid_df.columns[1:]
        )
        return labelled_df.unionByName(self.quarantine.read(), allowMissingColumns=True)


class MessageDeduplicator(MicroBatchJob):
    """Keep the first occurrence of each message, no matter how late a redelivery or resend arrives.

    A resend has the same device, message ID and local time. The clean table is partitioned by that local time, so
    each micro-batch only scans nearby time ranges for duplicates. To avoid partition skew, messages without a
    plausible local time are hash-distributed over the first `buckets` periods of 1970.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = 16,
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.buckets = buckets
        schema = f"{TABLES['hub_messages']}, filed_at timestamp"
        self.clean = self.first_copies(
            "clean", schema, "filed_at", _deduplication_key()
        )

    def events(self, messages_df: DataFrame) -> DataFrame:
        local_time = parse_local_time()
        hashed_micros = F.pmod(
            F.xxhash64(_deduplication_key()), F.lit(self.buckets * self.period_length)
        )
        micros = F.when(
            F.year(local_time).between(*PLAUSIBLE_YEARS), ntz_to_micros(local_time)
        ).otherwise(hashed_micros)
        partition_time = F.when(
            _has_resend_key(), F.timestamp_micros(micros)
        ).otherwise(F.col("enqueued_utc"))
        return messages_df.withColumn("filed_at", partition_time)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(HUB_ORDER)
        )
        # Spark applies the window group limit in each task before the shuffle, so bursts of duplicates are not shuffled.
        deduplicated_df = (
            batch_df.withColumn("identity", _deduplication_key())
            .withColumn("copy_no", row_number)
            .filter("copy_no = 1")
        )
        self.clean.table.write_batch(
            self.clean.unseen(deduplicated_df, batch_id, times=batch_df), batch_id
        )

    def result(self) -> DataFrame:
        """Return the main columns of the deduplicated messages."""
        return self.clean.table.read().select(
            "hub_seq",
            "device_id",
            "envelope.message_id",
            "rec_time",
            "enqueued_utc",
            "temp_out",
            "rain_total",
        )


def _deduplication_key() -> Column:
    fallback_key = F.when(~_has_resend_key(), F.col("hub_seq")).alias("number")
    return F.struct("device_id", "envelope.message_id", "rec_time", fallback_key)


def _has_resend_key() -> Column:
    """Check whether a message has the fields needed to detect a resend. If not, only `hub_seq` identifies it."""
    return F.col("envelope.message_id").isNotNull() & F.col("rec_time").isNotNull()


def _coalesce_to_epoch(timestamp: Column) -> Column:
    return F.coalesce(timestamp, timestamp_literal(0))
