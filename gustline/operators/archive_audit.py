"""Data quality checks and schema profiling for archive files, run before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.archive_paths import (
    format_partition_path,
    extract_partition_path,
)
from gustline.functions.columns import prevent_pushdown
from gustline.operators.lines import (
    BLANK,
    GOOD,
    KNOWN_FIELDS,
    validate_lines,
    parse_json_object,
)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's blank, valid, invalid, duplicate and mispartitioned lines, device count and time range."""
    is_valid = F.col("outcome") == GOOD
    validated = validate_lines(lines).select(
        "file_path",
        "outcome",
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("device_id", "enqueued_utc")
        ),
        # Shuffle a cryptographic hash instead of the line text, which is ten times larger.
        F.when(is_valid, F.unhex(F.sha2("line_text", 256))).alias("digest"),
    )
    line_counts = validated.groupBy(validated.columns).agg(F.count("*").alias("copies"))
    return line_counts.groupBy("file_path").agg(
        F.sum("copies").alias("line_count"),
        _count_lines_where(F.col("outcome") == BLANK).alias("blank_lines"),
        _count_lines_where(is_valid).alias("good_lines"),
        _count_lines_where(~F.col("outcome").isin(GOOD, BLANK)).alias("bad_lines"),
        (_count_lines_where(is_valid) - F.count_if(is_valid)).alias("repeated_lines"),
        _count_lines_where(
            format_partition_path("enqueued_utc") != extract_partition_path()
        ).alias("misfiled_lines"),
        F.count_distinct("device_id").alias("devices"),
        F.min("enqueued_utc").alias("first_enqueued"),
        F.max("enqueued_utc").alias("last_enqueued"),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines and files per top-level field name and JSON type to detect schema drift.

    A file has few distinct line schemas, so lines are aggregated by schema before the fields are exploded.
    """
    parsed = lines.withColumn(
        "fields", prevent_pushdown(parse_json_object("map<string, string>"))
    )
    # Spark converts every value to a string. Insert a space after each quote to mark the original JSON strings.
    marked_fields = F.from_json(
        F.replace("line_text", F.lit('"'), F.lit('" ')), "map<string, string>"
    )
    schema_counts = (
        parsed.filter(F.col("fields").isNotNull())
        .select(
            "file_path",
            F.map_keys("fields").alias("names"),
            F.map_values(marked_fields).alias("spellings"),
        )
        .groupBy(
            "file_path", "names", F.transform("spellings", _json_type).alias("types")
        )
        .agg(F.count("*").alias("lines"))
    )
    last_index = F.size("names") - F.array_position(
        F.reverse("names"), F.col("field_name")
    ).cast("int")
    fields = schema_counts.withColumn(
        "field_name", F.explode(F.array_distinct("names"))
    )
    profile = fields.groupBy(
        "field_name", F.get("types", last_index).alias("json_type")
    ).agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.min("file_path").alias("first_file"),
        F.max("file_path").alias("last_file"),
    )
    return profile.withColumn("known", F.col("field_name").isin(*KNOWN_FIELDS))


def _count_lines_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def _json_type(spelling: Column) -> Column:
    """Infer a value's JSON type from its string representation, where a leading space marks a JSON string."""
    return (
        F.when(spelling.isNull(), "null")
        .when(spelling.startswith(" "), "string")
        .when(spelling.startswith("{"), "object")
        .when(spelling.startswith("["), "array")
        .when(spelling.isin("true", "false"), "boolean")
        .when(spelling.rlike(r"^-?\d+$"), "integer")
        .otherwise("number")
    )
