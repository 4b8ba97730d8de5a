"""Data profiling and validation of the raw delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import profiles
from threadmill.plans.validate import quarantine
from threadmill.queries import sql_parts as sql
from threadmill.scratch import scratch_path
from threadmill.sources.archive import Archive, union_by_kind

_KEYS = "list_distinct(json_keys(record))"


def _non_boolean_number_sql(name: str, sql_type: str) -> str:
    return f"if({sql.json_type_of(name)} <> 'BOOLEAN', {sql.extract_number(name, sql_type)}, NULL)"


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records that contain each top-level JSON key."""
    archive = Archive(spark, folder)
    return union_by_kind(lambda kind: profiles.key_profile(archive.raw(kind)))


KEY_PROFILE_SQL = sql.union_all_kinds(
    lambda kind: f"""
    SELECT json_key, count(*) AS records,
        count(*) / (SELECT count(*) FROM {sql.raw_records(kind)}) AS share
    FROM (SELECT unnest({_KEYS}) AS json_key FROM {sql.raw_records(kind)}) GROUP BY json_key"""
)


def key_set_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct JSON key sets to check schema consistency within a dump."""
    archive = Archive(spark, folder)
    return union_by_kind(lambda kind: profiles.key_set_shapes(archive.raw(kind)))


KEY_SET_SHAPES_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT min(line_no) AS first_line_no, coalesce(array_to_string(shape, ','), '') AS key_list,
        CAST(len(shape) AS INTEGER) AS key_count, count(*) AS records
    FROM (SELECT line_no, list_sort({_KEYS}) AS shape FROM {sql.raw_records(kind)})
    GROUP BY shape""")


def field_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON value types of each key to find mixed-type fields."""
    archive = Archive(spark, folder)
    return union_by_kind(lambda kind: profiles.field_type_profile(archive.raw(kind)))


FIELD_TYPE_PROFILE_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT entry.key AS json_key, {sql.type_name("entry.type")} AS json_type,
        count(*) AS records, min(line_no) AS first_line_no
    FROM {sql.raw_records(kind)}, json_each(record) entry GROUP BY ALL""")


def key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: the months in which JSON keys are added or dropped."""
    archive = Archive(spark, folder)
    return union_by_kind(lambda kind: profiles.key_drift(archive.raw(kind)))


KEY_DRIFT_SQL = sql.union_all_kinds(lambda kind: f"""
    WITH dated AS (
        SELECT {sql.MONTH} AS month, record
        FROM (SELECT record, {_non_boolean_number_sql("created_utc", "BIGINT")} AS created_utc
              FROM {sql.raw_records(kind)})
        WHERE {sql.HAS_VALID_TIMESTAMP}),
    steps AS (
        SELECT month AS later, lag(month) OVER (ORDER BY month) AS earlier
        FROM (SELECT DISTINCT month FROM dated) QUALIFY earlier IS NOT NULL),
    counts AS (
        SELECT month, json_key, count(*) AS records
        FROM (SELECT month, unnest({_KEYS}) AS json_key FROM dated) GROUP BY ALL)
    SELECT later AS year_month, json_key, if(min(month) = later, 'added', 'dropped') AS drift,
        min(records) AS records
    FROM steps JOIN counts ON month IN (earlier, later)
    GROUP BY later, json_key HAVING count(*) = 1""")


def required_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and null values per required field and flag strict extraction failures."""
    archive = Archive(spark, folder)
    return union_by_kind(
        lambda kind: profiles.required_fields_report(archive.raw(kind), kind)
    )


REQUIRED_FIELDS_REPORT_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT theme, field_name, count(*) FILTER (found IS NULL) AS absent_records,
        count(*) FILTER (found = 'NULL') AS null_records,
        count(*) FILTER (found <> 'NULL') AS value_records, count(found) = 0 AS fails_strict
    FROM (SELECT theme, field_name, json_type(record, '$.' || field_name) AS found
          FROM (SELECT *, unnest({kind.field_names}) AS field_name FROM {sql.raw_records(kind)}))
    GROUP BY theme, field_name""")


def cleaning_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run cleaning and report each theme's kept and dropped lines and size before and after."""
    archive = Archive(spark, folder)
    return union_by_kind(lambda kind: profiles.cleaning_yield(archive.raw(kind), kind))


def dump_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw lines and list each with its rejection reason."""
    archive = Archive(spark, folder)
    quarantine_path = scratch_path(spark)
    invalid_lines = union_by_kind(
        lambda kind: quarantine(archive.raw(kind), quarantine_path, kind)
    )
    return invalid_lines.drop("json_line")


DUMP_VALIDATION_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT line_no, theme, CASE
        WHEN regexp_full_match(json_line, '[ \\t\\r\\n]*') THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN ({sql.json_type_of("id")} = 'VARCHAR' AND {sql.extract_text("id")} <> '') IS NOT TRUE
            THEN 'no_id'
        WHEN ({_non_boolean_number_sql("created_utc", "DOUBLE")} BETWEEN 1 AND 4294967295) IS NOT TRUE
            THEN 'bad_time'
        WHEN {sql.json_type_of("score")} <> 'NULL' AND {_non_boolean_number_sql("score", "DOUBLE")} IS NULL
            THEN 'bad_score' END AS problem
    FROM raw_{kind.table} LEFT JOIN {sql.raw_records(kind)} USING (line_no, theme)
    WHERE problem IS NOT NULL""")
