"""Data quality checks on the raw archive, given as one row per line: `(dt, hour, file_name, value)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_text
from tillstream.operators import containment, orders
from tillstream.operators.frames import compute_once, union_all
from tillstream.schema import NUMBER_FIELDS, ORDER_FIELDS, struct_of


def folder_inventory(lines: DataFrame) -> DataFrame:
    """Count the files, lines and uncompressed bytes in each partition folder, and the lines in its largest file."""
    file_stats = lines.groupBy("dt", "hour", "file_name").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes")
    )
    return file_stats.groupBy("dt", "hour").agg(
        F.count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("byte_count"),
        F.max("lines").alias("largest_file_lines"),
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines by archive date and outcome: `counted` if the views accept the line, otherwise its reject reason."""
    outcome = F.coalesce("reject_reason", F.lit("counted")).alias("outcome")
    decoded = orders.decode_for_metrics(lines.select("dt", "value"))
    return decoded.groupBy("dt", outcome).agg(F.count("*").alias("line_count"))


def archived_orders(lines: DataFrame) -> DataFrame:
    """Parse the valid orders from `lines`, keeping their partition as `archive_dt` and `archive_hour`."""
    renamed = lines.withColumnsRenamed({"dt": "archive_dt", "hour": "archive_hour"})
    return orders.parse_valid_orders(renamed)


def build_day_index(lines: DataFrame) -> DataFrame:
    """Map each event day to the partitions containing its orders, so that jobs on a few days can prune the rest."""
    return (
        archived_orders(lines)
        .groupBy("day", "archive_dt", "archive_hour")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def schema_profile(lines: DataFrame) -> DataFrame:
    """Profile each observed top-level field and JSON type: line count, date range and whether the schema declares it.

    Lines are grouped by JSON shape first, so only the distinct shapes are parsed.
    """
    value, fields = F.col("value"), F.col("fields")
    shapes = lines.groupBy(json_text.shape(value).alias("value"), "dt").count()
    typed_fields = F.when(
        json_text.starts_with_object(value) & json_text.is_json(value),
        F.reverse(json_text.field_types(value)),
    )
    names = fields["field_name"]
    last_occurrences = F.filter(
        fields,
        lambda field, index: F.array_position(names, field["field_name"]) == index + 1,
    )
    deduplicated_fields = F.when(
        F.size(F.array_distinct(names)) == F.size(names), fields
    ).otherwise(last_occurrences)
    name = F.col("field_name")
    declared_type = F.when(name.isin(*NUMBER_FIELDS), "integer").when(
        name.isin(*ORDER_FIELDS), "string"
    )
    return (
        compute_once(shapes, fields=typed_fields)
        .select("dt", "count", F.inline(deduplicated_fields))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("declared", F.col("json_type").eqNullSafe(declared_type))
    )


def find_replayed_files(lines: DataFrame) -> DataFrame:
    """Find files whose distinct lines are a subset of another file's, with the smallest such path as `covered_by`.

    Among files with identical content, the one with the smallest path is treated as the original.
    """
    file_lines = lines.select(
        F.concat_ws("/", "dt", "hour", "file_name").alias("name"),
        F.col("value").alias("element"),
    )
    return containment.find_covered_sets(file_lines).toDF(
        "file_path", "distinct_lines", "covered_by"
    )


def reconcile(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the topic's order ids whose count differs in the archive, with status `missing`, `short` or `extra`.

    Both sides go through a single aggregation, so a heavily duplicated id shuffles only one row per task.
    """
    combined = union_all(
        [messages.select("value", "arrival_ts"), lines.select("value")]
    )
    parsed = compute_once(
        combined,
        parsed=json_text.parse_wrapped(F.col("value"), struct_of(order_id="string")),
    )
    ids = parsed.select(
        json_text.unwrap_object(F.col("parsed"))["order_id"].alias("order_id"),
        "arrival_ts",
    )
    counts = (
        ids.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.count("arrival_ts").alias("topic_copies"),
            F.count_if(F.col("arrival_ts").isNull()).alias("archive_copies"),
            F.min("arrival_ts").alias("first_arrival"),
        )
    )
    topic_count = F.col("topic_copies")
    archive_count = F.col("archive_copies")
    return counts.filter((topic_count > 0) & (topic_count != archive_count)).withColumn(
        "status", _reconciliation_status(topic_count, archive_count)
    )


def _reconciliation_status(topic_count: Column, archive_count: Column) -> Column:
    return (
        F.when(archive_count == 0, "missing")
        .when(archive_count < topic_count, "short")
        .otherwise("extra")
    )
