"""Data profiling for raw dumps, used to decide which fields to keep and which types to declare.

Each function takes raw lines of one record kind and skips any that are not a single JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.json_text import truncate_long_numbers
from threadmill.functions.json_values import as_epoch_seconds, json_type
from threadmill.functions.times import has_valid_created_time, month_label, month_number
from threadmill.operators.cleaning import parse_and_clean
from threadmill.operators.parsing import (
    RECORD,
    outcome_counts,
    parse_all_keys,
    parse_records,
    select_records,
)
from threadmill.schemas import RecordKind
from threadmill.scratch import materialize
from threadmill.sources.jsonl import record_line


def key_profile(lines: DataFrame) -> DataFrame:
    """Return the count and share of records containing each top-level key."""
    counts = materialize(_count_keys(_count_key_lists(_with_keys(lines))))
    total_records = (
        counts.where(F.col("json_key").isNull()).agg(F.sum("records")).scalar()
    )
    key_counts = counts.where(F.col("json_key").isNotNull())
    return key_counts.withColumn("share", F.col("records") / total_records)


def key_set_shapes(lines: DataFrame) -> DataFrame:
    """Return each distinct set of top-level keys with its record count and first line number."""
    return (
        _count_key_lists(_with_keys(lines))
        .groupBy(F.sort_array("keys").alias("keys"))
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.sum("records").alias("records"),
        )
        .select(
            "first_line_no",
            F.array_join("keys", ",").alias("key_list"),
            F.size("keys").alias("key_count"),
            "records",
        )
    )


def field_type_profile(lines: DataFrame) -> DataFrame:
    """Return the record count and first line number for each top-level key and JSON type."""
    return (
        parse_all_keys(
            lines.withColumn("json_line", truncate_long_numbers(F.col("json_line")))
        )
        .select("line_no", F.inline(_deduplicate_entries()))
        .groupBy(
            F.col("key").alias("json_key"), json_type(F.col("value")).alias("json_type")
        )
        .agg(F.count("*").alias("records"), F.min("line_no").alias("first_line_no"))
    )


def key_drift(lines: DataFrame) -> DataFrame:
    """Detect schema drift: keys added or dropped since the previous month with records.

    ``records`` is the key's record count in whichever of the two months contains it.
    """
    dated_records = (
        parse_records(lines, ["created_utc"])
        .withColumn("created_utc", as_epoch_seconds(F.col("created_utc")))
        .where(has_valid_created_time())
        .withColumns({"month": month_number(), "keys": F.json_object_keys("json_line")})
    )
    counts = materialize(_count_keys(_count_key_lists(dated_records, "month"), "month"))

    def with_adjacent_months(df: DataFrame, prev_col: str, next_col: str) -> DataFrame:
        key_window = Window.partitionBy("json_key").orderBy("month")
        return df.withColumns(
            {
                prev_col: F.lag("month").over(key_window),
                next_col: F.lead("month").over(key_window),
            }
        )

    all_months = with_adjacent_months(
        counts.where(F.col("json_key").isNull()), "before", "after"
    )
    key_months = with_adjacent_months(
        counts.where(F.col("json_key").isNotNull()), "seen_before", "seen_after"
    )

    def build_drift_event(drift_type: str, adjacent_col: str, month_col: str) -> Column:
        is_absent = F.col(adjacent_col).isNotNull() & ~F.equal_null(
            adjacent_col, f"seen_{adjacent_col}"
        )
        event = F.struct(
            month_label(month_col).alias("year_month"), F.lit(drift_type).alias("drift")
        )
        return F.when(is_absent, event)

    events = F.array(
        build_drift_event("added", "before", "month"),
        build_drift_event("dropped", "after", "after"),
    )
    return (
        key_months.join(all_months.select("month", "before", "after"), "month")
        .select(F.inline(F.array_compact(events)), "json_key", "records")
        .select("year_month", "json_key", "drift", "records")
    )


def required_fields_report(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Count absent, null and populated values for each theme and required field.

    ``fails_strict`` flags fields that would cause strict extraction to reject the dump.
    """

    def build_field_stats(field: str) -> Column:
        present_count = F.count(field)
        null_count = F.count_if(F.is_variant_null(field))
        return F.struct(
            F.lit(field).alias("field_name"),
            (F.count("*") - present_count).alias("absent_records"),
            null_count.alias("null_records"),
            (present_count - null_count).alias("value_records"),
            (present_count == 0).alias("fails_strict"),
        )

    raw_records = select_records(parse_records(lines, kind.field_names))
    field_stats = raw_records.groupBy("theme").agg(
        F.array(*map(build_field_stats, kind.field_names)).alias("fields")
    )
    return field_stats.select("theme", F.inline("fields"))


def cleaning_yield(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Preview cleaning for each theme: line counts by outcome, and raw and cleaned byte sizes."""
    lines_with_size = lines.withColumn("raw_bytes", F.octet_length("json_line") + 1)
    cleaned_bytes = F.when(
        F.col("outcome") == RECORD, F.octet_length(record_line(kind)) + 1
    )
    return (
        parse_and_clean(lines_with_size, kind)
        .groupBy("theme")
        .agg(
            *outcome_counts(),
            F.sum("raw_bytes").alias("raw_bytes"),
            total(cleaned_bytes).alias("cleaned_bytes"),
        )
    )


def _with_keys(lines: DataFrame) -> DataFrame:
    return parse_all_keys(lines, as_text=True).withColumn("keys", F.map_keys("record"))


def _count_key_lists(records: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate by the raw ``keys`` list, as a dump has many records but few distinct lists."""
    return (
        records.groupBy(*group_cols, "keys")
        .agg(F.count("*").alias("records"), F.min("line_no").alias("first_line_no"))
        .withColumn("keys", F.array_distinct("keys"))
    )


def _count_keys(key_lists: DataFrame, *group_cols: str) -> DataFrame:
    """Count records per group and key. The row with a null key holds the group total."""
    key = F.explode(F.array_append("keys", F.lit(None).cast("string")))
    exploded = key_lists.select(*group_cols, "records", key.alias("json_key"))
    return exploded.groupBy(*group_cols, "json_key").agg(
        F.sum("records").alias("records")
    )


def _deduplicate_entries() -> Column:
    """Return the entries of the ``record`` map, keeping the last occurrence of each key."""
    keys = F.map_keys("record")
    entries = F.map_entries("record")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return index + F.array_position(F.reverse(keys), entry["key"]) == F.size(keys)

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
