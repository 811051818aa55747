"""Remote start/stop state: `stop` suppresses a station's readings until `start`. The initial state is started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import utc_day
from gustline.functions.weather import is_hot, is_valid_status
from gustline.operators.timeline import Timeline, nearest, total

# The two method names that a station handles (exact match only), and its replies to method calls.
START = "start"
STOP = "stop"
REPLY_STATUS = 200
REPLIES = {START: "Successfully started", STOP: "Successfully stopped"}
DEFAULT_REPLY = "This is the response from the device"

# Commands take effect before readings with the same timestamp.
EVENT_ORDER = ["idx", "is_reading", "event_id"]


def build_switch_events(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Union readings and start/stop commands into events. `stops` is null for readings. Supports streaming input."""
    command_events = commands.filter(F.col("method_name").isin(START, STOP)).select(
        "device_id",
        F.col("ts").alias("idx"),
        F.lit(False).alias("is_reading"),
        F.col("command_id").alias("event_id"),
        (F.col("method_name") == STOP).alias("stops"),
    )
    reading_events = readings.withColumns(
        {"is_reading": F.lit(True), "event_id": F.col("reading_id")}
    )
    return reading_events.unionByName(command_events, allowMissingColumns=True)


def build_event_timeline(events: DataFrame) -> Timeline:
    """Fit a timeline that orders each station's readings and commands."""
    return Timeline.fit(events, ["device_id"], EVENT_ORDER)


def with_switch_state(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `stopped`: whether the station was stopped immediately before each event."""
    with_state = timeline.look_back(events, stopped=nearest("stops"))
    return with_state.withColumn("stopped", F.col("stopped").eqNullSafe(True))


def filter_started_readings(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the readings taken while their station was started."""
    events = build_switch_events(readings, commands)
    with_state = with_switch_state(events, build_event_timeline(events))
    return with_state.filter(F.col("is_reading") & ~F.col("stopped")).select(
        readings.columns
    )


def count_reading_outcomes(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Count readings by outcome, and the sent readings that raised an alert, per device and UTC day."""
    events = build_switch_events(readings, commands)
    reading_events = with_switch_state(events, build_event_timeline(events)).filter(
        "is_reading"
    )
    is_started = ~F.col("stopped")
    lost_connection = F.col("status.lost_connection")
    return reading_events.groupBy("device_id", utc_day("idx").alias("utc_day")).agg(
        F.count("*").alias("readings"),
        F.count_if("stopped").alias("stopped"),
        F.count_if(is_started & lost_connection).alias("lost_connection"),
        F.count_if(is_started & lost_connection.isNull()).alias("no_data"),
        F.count_if(is_started & is_valid_status()).alias("sent"),
        F.count_if(is_started & is_valid_status() & is_hot()).alias("alerts"),
    )


def find_stopped_intervals(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Return one row per interval in which a station was stopped, with the count of valid readings withheld.

    The count is the number of readings after the stop minus the number after the next start,
    which avoids a range join between intervals and readings.
    """
    events = build_switch_events(readings.filter(is_valid_status()), commands)
    timeline = build_event_timeline(events)
    with_counts = timeline.look_around(
        events,
        back={"stopped": nearest("stops")},
        ahead={"to_come": total("is_reading")},
    )
    start_event = F.when(~F.col("stops"), F.struct("idx", "to_come"))
    command_events = timeline.look_ahead(
        with_counts.filter(~F.col("is_reading")), start=nearest(start_event)
    )
    return command_events.filter(
        F.col("stops") & ~F.col("stopped").eqNullSafe(True)
    ).select(
        F.col("event_id").alias("command_id"),
        "device_id",
        F.col("idx").alias("stopped_at"),
        F.col("start.idx").alias("started_at"),
        (F.col("to_come") - F.zeroifnull("start.to_come")).alias("withheld"),
    )


def derive_command_replies(commands: DataFrame) -> DataFrame:
    """Derive the station's reply to each command and the command's actual effect.

    A station reports success even for a misspelt or redundant command. `effect` is 'stopped' or 'started' for
    a state change, 'repeated' if the station was already in that state, and 'ignored' for an unknown method.
    """
    method = F.col("method_name")
    command_events = commands.withColumn(
        "stops", F.when(method.isin(START, STOP), method == STOP)
    )
    with_state = with_switch_state(
        command_events,
        Timeline.fit(command_events, ["device_id"], ["ts", "command_id"]),
    )
    effect = (
        F.when(F.col("stops").isNull(), "ignored")
        .when(F.col("stops") == F.col("stopped"), "repeated")
        .when(F.col("stops"), "stopped")
        .otherwise("started")
    )
    reply = F.coalesce(
        *(F.when(method == name, text) for name, text in REPLIES.items()),
        F.lit(DEFAULT_REPLY)
    )
    reply_cols = [
        F.lit(REPLY_STATUS).alias("status"),
        reply.alias("reply"),
        effect.alias("effect"),
    ]
    return with_state.select(
        "command_id", "device_id", "ts", "method_name", *reply_cols
    )
