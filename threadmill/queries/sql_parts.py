"""Reusable DuckDB fragments for building the queries' reference SQL."""

from __future__ import annotations

from collections.abc import Callable

from threadmill.schemas import COMMENTS, KINDS, Field, RecordKind, ValueType

IS_USER = "author NOT IN ('', '[deleted]')"
HAS_VALID_TIMESTAMP = "created_utc BETWEEN 1 AND 4294967295"
DAY = "(DATE '1970-01-01' + CAST(created_utc // 86400 AS INTEGER))"
MONTH = f"strftime({DAY}, '%Y-%m')"
EMPTY_MEDIA = """('null', '{}', '[]', '""', '0', 'false')"""


def union_all_kinds(build_sql: Callable[[RecordKind], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{k.name}' AS kind, * FROM ({build_sql(k)})" for k in KINDS
    )


def deduplicate_by_id(table: str) -> str:
    return f"""(SELECT * FROM {table} WHERE id IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY id))"""


def deduplicate_with_valid_timestamp(table: str) -> str:
    return f"(SELECT * FROM {deduplicate_by_id(table)} WHERE {HAS_VALID_TIMESTAMP})"


def stored_rows(table: str) -> str:
    return f"""(SELECT * FROM {table}
        QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY theme, id))"""


def counted_rows(comments: str = "forum_comments", posts: str = "forum_posts") -> str:
    """Select the rows counted by the ranked summary. Only posts have a null ``link_id``."""
    return f"""(SELECT theme, author, link_id FROM {comments} WHERE {IS_USER} AND link_id <> ''
        UNION ALL SELECT theme, author, NULL FROM {posts} WHERE {IS_USER})"""


def author_stats(comments: str, posts: str) -> str:
    return f"""(SELECT theme, author,
            count(*) FILTER (is_comment) AS num_comments,
            count(DISTINCT item) FILTER (is_comment) AS num_comments_unique_posts,
            count(*) FILTER (NOT is_comment) AS num_posts,
            count(DISTINCT item) FILTER (NOT is_comment) AS num_posts_unique
        FROM (SELECT theme, author, link_id AS item, true AS is_comment FROM {comments}
              UNION ALL SELECT theme, author, id, false FROM {posts})
        GROUP BY ALL)"""


def raw_records(kind: RecordKind) -> str:
    """Select the raw lines that parse as a single JSON object, exposed as ``record``."""
    return f"""(SELECT * FROM (
            SELECT line_no, theme, TRY_CAST(json_line AS JSON) AS record FROM raw_{kind.table})
        WHERE json_type(record) = 'OBJECT')"""


def json_type_of(name: str) -> str:
    return f"json_type(record, '$.{name}')"


def type_name(duckdb_type: str) -> str:
    return f"""CASE {duckdb_type}
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        ELSE lower({duckdb_type}) END"""


def extract_text(name: str) -> str:
    return f"json_extract_string(record, '$.{name}')"


def extract_number(name: str, sql_type: str) -> str:
    text_expr = extract_text(name)
    double_expr = f"TRY_CAST({text_expr} AS DOUBLE)"
    return f"""CASE
        WHEN {json_type_of(name)} = 'BOOLEAN' THEN CAST({text_expr} = 'true' AS {sql_type})
        WHEN regexp_full_match({text_expr}, '-?[0-9]+') THEN TRY_CAST({text_expr} AS {sql_type})
        WHEN {json_type_of(name)} = 'DOUBLE'
            THEN TRY_CAST({double_expr if sql_type == "DOUBLE" else f"trunc({double_expr})"} AS {sql_type}) END"""


def cleaned_value(field: Field) -> str:
    name = field.name
    return {
        ValueType.TEXT: extract_text(name),
        ValueType.INTEGER: extract_number(name, "BIGINT"),
        ValueType.REAL: extract_number(name, "DOUBLE"),
        ValueType.FLAG: f"if({json_type_of(name)} <> 'VARCHAR', {extract_number(name, 'DOUBLE')} <> 0, NULL)",
        ValueType.JSON: f"nullif(CAST(json_normalize(record -> '$.{name}') AS VARCHAR), 'null')",
    }[field.value_type]


def stored_value(kind: RecordKind, name: str) -> str:
    (field,) = (field for field in kind.fields if field.name == name)
    default = "NULL" if field.if_absent is None else repr(field.if_absent)
    integer_expr = extract_number(name, "BIGINT")
    if field.value_type is ValueType.JSON:
        return f"if({cleaned_value(field)} NOT IN {EMPTY_MEDIA}, {cleaned_value(field)}, {default})"
    if name == "edited" and kind is COMMENTS:
        is_integral = f"{json_type_of(name)} IN ('BOOLEAN', 'BIGINT', 'UBIGINT')"
        return f"coalesce(if({is_integral}, {integer_expr}, NULL), {default})"
    if name == "edited" or field.value_type is ValueType.FLAG:
        return f"if({json_type_of(name)} <> 'NULL', {integer_expr}, {default})"
    return f"if({json_type_of(name)} IS NULL, {default}, {cleaned_value(field)})"


def cleaned_records(kind: RecordKind) -> str:
    select_list = ", ".join(
        f"{cleaned_value(field)} AS {field.name}" for field in kind.fields
    )
    return f"(SELECT line_no, theme, {select_list} FROM {raw_records(kind)})"


def normalized_records(kind: RecordKind) -> str:
    field_names = kind.stored_schema.names[2:]
    select_list = ", ".join(
        f"{stored_value(kind, name)} AS {name}" for name in field_names
    )
    return f"(SELECT line_no, theme, {select_list} FROM {raw_records(kind)})"


def stored_table(kind: RecordKind) -> str:
    """Select the rows expected after loading the cleaned ``kind`` table into an empty store."""
    replacements = "coalesce(edited, -1) AS edited"
    if kind is not COMMENTS:
        replacements += f""",
            coalesce(CAST(is_self AS BIGINT), 0) AS is_self,
            coalesce(CAST(over_18 AS BIGINT), 0) AS over_18,
            coalesce(CAST(stickied AS BIGINT), -1) AS stickied,
            if(media NOT IN {EMPTY_MEDIA}, media, 'unknown') AS media"""
    subquery = (
        f"SELECT * REPLACE ({replacements}) FROM {stored_rows(f'forum_{kind.table}')}"
    )
    return f"(SELECT {', '.join(kind.stored_schema.names)} FROM ({subquery}))"


def tsv_values(kind: RecordKind) -> str:
    """Build a select list that mimics a TSV round trip by converting empty strings to null."""
    text_types = (ValueType.TEXT, ValueType.JSON)
    return ", ".join(
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.value_type in text_types
            else field.name
        )
        for field in kind.fields
    )


def summary_file_name(user_count_expr: str) -> str:
    """Build the summary file name expression, evaluated over :func:`author_stats` rows."""
    return f"""printf('user_summary_%dcomments_%dposts_%dusers.tsv',
        CAST(sum(num_comments) OVER (PARTITION BY theme) AS BIGINT),
        CAST(sum(num_posts) OVER (PARTITION BY theme) AS BIGINT),
        {user_count_expr} OVER (PARTITION BY theme))"""
