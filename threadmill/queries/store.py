"""Load, maintain and query the stored tables. Queries that load data create a new store."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.predicates import DELETED
from threadmill.operators import dedup
from threadmill.operators.activity import zero_fill
from threadmill.operators.cleaning import clean_lines
from threadmill.operators.normalizing import normalize_cleaned
from threadmill.plans import lookup, threads, upkeep
from threadmill.plans.latest import merge_delivery
from threadmill.plans.load import (
    load_delivery,
    load_records,
    load_together,
    preview_load,
)
from threadmill.plans.period import read_extract, retrieve_period
from threadmill.plans.refresh import SavedSummary
from threadmill.plans.reports import run_report
from threadmill.plans.summaries import summarize_stored
from threadmill.plans.verify import FAULT_COLUMNS, verify_tables
from threadmill.queries import sql_parts as sql
from threadmill.queries import users
from threadmill.schemas import COMMENTS, KINDS, SUBMISSIONS, RecordKind
from threadmill.scratch import materialize, scratch_path
from threadmill.sources.archive import Archive, union_by_kind
from threadmill.sources.layout import collect_themes
from threadmill.sources.names import read_names
from threadmill.sources.record_table import RecordTable
from threadmill.sources.store import Store
from threadmill.sources.tsv import read_tsv, write_tsv

_COMMENTS = sql.stored_table(COMMENTS)
_POSTS = sql.stored_table(SUBMISSIONS)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate comments as a load into an empty store would, keeping the first occurrence."""
    return dedup.dedup_first(Archive(spark, folder).comments)


DEDUP_FIRST_SQL = f"SELECT * FROM {sql.stored_rows('forum_comments')}"


def new_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments in the raw delivery that a load would add to the cleaned comments."""
    archive = Archive(spark, folder)
    return dedup.filter_new_rows(
        clean_lines(archive.raw(COMMENTS), COMMENTS), archive.comments
    )


NEW_ROWS_ONLY_SQL = f"""
    SELECT * FROM {sql.stored_rows(sql.cleaned_records(COMMENTS))}
    ANTI JOIN forum_comments USING (theme, id)"""


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load posts into a new table and return the stored rows with their source line numbers."""
    return load_records(
        Archive(spark, folder).posts, scratch_path(spark), SUBMISSIONS
    ).read()


WRITE_TABLE_SQL = f"SELECT * FROM {_POSTS}"


def user_summary_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write a summary of all stored authors to files named after each theme's totals."""
    archive = Archive(spark, folder)
    themes = collect_themes(
        archive.comments.select("theme").union(archive.posts.select("theme"))
    )
    return summarize_stored(spark, _get_or_create_store(archive), themes)


USER_SUMMARY_TABLES_SQL = f"""
    SELECT theme, author,
        if(author IS NULL, 0, s.num_comments) AS num_comments,
        if(author IS NULL, 0, s.num_comments_unique_posts) AS num_comments_unique_posts,
        if(author IS NULL, 0, s.num_posts_unique) AS num_posts_unique,
        {sql.summary_file_name("count(*)")} AS file_name
    FROM {sql.author_stats(_COMMENTS, _POSTS)} s"""


def append_new_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned tables, append new rows from the raw delivery, and list all stored rows."""
    tables = Store(spark, _create_store_with_delivery(Archive(spark, folder))).tables()

    def read_stored_rows(kind: RecordKind) -> DataFrame:
        stored = tables[kind].read(with_load_id=True)
        return stored.select(
            F.col("load_id").cast("int").alias("delivery"),
            *("line_no", "theme", "id", "author"),
            F.col(kind.text_field).alias("content"),
        )

    return union_by_kind(read_stored_rows)


def _deliveries(kind: RecordKind) -> str:
    return f"""(SELECT 1 AS delivery, * FROM forum_{kind.table}
        UNION ALL SELECT 2, * FROM {sql.cleaned_records(kind)})"""


APPEND_NEW_DELIVERY_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT delivery, line_no, theme, id, author, {kind.text_field} AS content
    FROM {_deliveries(kind)}
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY theme, id ORDER BY delivery, line_no) = 1
    """)


def preview_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a load of the raw delivery, counting new, existing and duplicate records."""
    archive = Archive(spark, folder)
    tables = Store(spark, _create_store(archive)).tables()
    return union_by_kind(
        lambda kind: preview_load(clean_lines(archive.raw(kind), kind), tables[kind])
    )


PREVIEW_DELIVERY_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT theme, count(*) AS offered_rows, CAST(0 AS BIGINT) AS erased_rows,
        count(id) - count(DISTINCT id) AS repeated_rows,
        count(DISTINCT id) FILTER (is_known) AS known_rows,
        offered_rows - repeated_rows - known_rows AS new_rows
    FROM {sql.cleaned_records(kind)}
    LEFT JOIN (SELECT DISTINCT theme, id, true AS is_known FROM forum_{kind.table})
        USING (theme, id)
    GROUP BY theme""")


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return theme and row counts for each load: the cleaned tables, then the raw delivery."""
    archive = Archive(spark, folder)
    return upkeep.delivery_log(
        spark, folder if archive.is_store else _create_store_with_delivery(archive)
    )


DELIVERY_LOG_SQL = f"""
    SELECT kind, CAST(delivery AS VARCHAR) AS load_id, 'loaded' AS status,
        count(DISTINCT theme) AS themes, count(line_no) AS stored_rows
    FROM ({sql.union_all_kinds(lambda _kind: "SELECT unnest([1, 2]) AS delivery")})
    LEFT JOIN ({APPEND_NEW_DELIVERY_SQL}) USING (kind, delivery)
    GROUP BY kind, delivery"""


def verify_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and integrity errors per batch after loading the cleaned and raw tables."""
    archive = Archive(spark, folder)
    report = verify_tables(
        spark, folder if archive.is_store else _create_store_with_delivery(archive)
    )
    return report.withColumn("batch", F.regexp_extract("batch", r"\d+", 0).cast("int"))


VERIFY_STORED_TABLES_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT delivery AS batch, count(*) FILTER (NOT is_blocked) AS stored_rows,
        count(*) FILTER (is_blocked) AS reserve_rows,
        {", ".join(f"CAST(0 AS BIGINT) AS {column}" for column in FAULT_COLUMNS)}, true AS is_sound
    FROM (SELECT delivery, id IS NOT NULL
              AND delivery > min(delivery) OVER (PARTITION BY theme, id) AS is_blocked
          FROM {_deliveries(kind)}
          QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY delivery, theme, id))
    GROUP BY delivery""")


def reload_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: count visible rows after an interrupted, a retried and a repeated load."""
    archive = Archive(spark, folder)
    store = Store(spark, scratch_path(spark))
    delivery = {kind: normalize_cleaned(archive.cleaned(kind), kind) for kind in KINDS}
    with suppress(InterruptedError), store.loading(delivery, "initial"):
        raise InterruptedError("stop between writing and committing")
    snapshots = [store.tables()]
    for load_id in ("initial", "repeat"):
        store.load(delivery, load_id)
        snapshots.append(store.tables())

    def count_rows_per_run(kind: RecordKind) -> DataFrame:
        snapshot_dfs = [tables[kind].read() for tables in snapshots]
        return _count_visible_rows(
            snapshot_dfs, delivery[kind].select("theme").distinct()
        )

    return union_by_kind(count_rows_per_run)


def _count_visible_rows(snapshots: list[DataFrame], themes: DataFrame) -> DataFrame:
    runs = (
        df.select("theme", "id", F.lit(n).alias("run_no"))
        for n, df in enumerate(snapshots, 1)
    )
    counts = (
        reduce(DataFrame.union, runs)
        .groupBy("theme", "run_no")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.isnull("id")).alias("null_id_rows"),
        )
    )
    theme_runs = themes.withColumn(
        "run_no", F.explode(F.sequence(F.lit(1), F.lit(len(snapshots))))
    )
    return zero_fill(
        theme_runs.join(counts, ["theme", "run_no"], "left"), counts.columns[2:]
    )


RELOAD_AFTER_STOP_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT theme, run_no, distinct_ids + null_id_rows AS stored_rows, distinct_ids, null_id_rows
    FROM (SELECT theme, run_no, if(run_no = 1, 0, count(DISTINCT id)) AS distinct_ids,
              (run_no - 1) * count(*) FILTER (id IS NULL) AS null_id_rows
          FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM forum_{kind.table})
          GROUP BY theme, run_no)""")


def upsert_latest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Load cleaned comments, upsert the raw delivery, and return each comment's latest version."""
    archive = Archive(spark, folder)
    path = scratch_path(spark)
    merge_delivery(archive.comments, path, delivery=1)
    table = merge_delivery(
        clean_lines(archive.raw(COMMENTS), COMMENTS), path, delivery=2
    )
    return table.read().select(
        "theme",
        "id",
        "delivery",
        "line_no",
        "author",
        "score",
        "body",
        "edited",
        "retrieved_on",
    )


UPSERT_LATEST_COMMENTS_SQL = f"""
    SELECT theme, id, delivery, line_no, author, score, body, edited, retrieved_on
    FROM {_deliveries(COMMENTS)} WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY theme, id ORDER BY
        if(isnan(retrieved_on), NULL, retrieved_on) DESC NULLS LAST, delivery DESC, line_no DESC)"""


def user_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Save the summary of the cleaned tables, then incrementally apply the raw delivery."""
    archive = Archive(spark, folder)
    summary = SavedSummary(spark, scratch_path(spark))
    summary.refresh(archive.comments, archive.posts, delivery="archive")
    comments, posts = (clean_lines(archive.raw(kind), kind) for kind in KINDS)
    summary.refresh(comments, posts, delivery="raw")
    return summary.read()


USER_SUMMARY_REFRESH_SQL = f"""
    SELECT theme, author, count(link_id) AS comment_count, count(DISTINCT link_id) AS unique_posts,
        count(*) - count(link_id) AS post_count,
        CASE WHEN bool_and(is_raw) THEN 'new' WHEN bool_or(is_raw) THEN 'updated'
             ELSE 'unchanged' END AS status
    FROM (SELECT *, false AS is_raw FROM {sql.counted_rows()}
          UNION ALL SELECT *, true FROM {sql.counted_rows(*map(sql.cleaned_records, KINDS))})
    GROUP BY theme, author"""


def author_history(
    spark: SparkSession, folder: str, authors: str | None = None
) -> DataFrame:
    """Return all stored comments and posts by the requested authors."""
    archive = Archive(spark, folder)
    return lookup.author_history(
        _read_author_requests(archive, authors), _get_or_create_store(archive)
    )


AUTHOR_HISTORY_SQL = sql.union_all_kinds(
    lambda kind: f"""
    SELECT line_no, theme, author, id, created_utc, score,
        {"body" if kind is COMMENTS else "title"} AS content
    FROM {sql.stored_table(kind)} WHERE author IN (SELECT author FROM author_lookups)"""
)


def author_stats_lookup(
    spark: SparkSession, folder: str, authors: str | None = None
) -> DataFrame:
    """Return each lookup request with the author's activity counts from the stored tables."""
    archive = Archive(spark, folder)
    return lookup.author_stats_lookup(
        _read_author_requests(archive, authors), _get_or_create_store(archive)
    )


AUTHOR_STATS_LOOKUP_SQL = f"""
    SELECT * FROM author_lookups request,
        (SELECT count(*) AS num_comments, count(DISTINCT link_id) AS num_comments_unique_posts
         FROM {_COMMENTS} WHERE author = request.author),
        (SELECT count(DISTINCT id) AS num_posts_unique FROM {_POSTS} WHERE author = request.author)
    """


def answered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Look up, by id, the stored comments and posts that the raw delivery's comments reply to."""
    archive = Archive(spark, folder)
    replies = clean_lines(archive.raw(COMMENTS), COMMENTS)
    parent_keys = replies.select("theme", F.col("parent_id").alias("reference"))
    return lookup.records_by_id(parent_keys, _get_or_create_store(archive))


ANSWERED_RECORDS_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT line_no, theme, author, id, created_utc, score,
        {"body" if kind is COMMENTS else "title"} AS content
    FROM {sql.stored_table(kind)} stored SEMI JOIN {sql.cleaned_records(COMMENTS)} reply
      ON reply.theme = stored.theme
     AND reply.parent_id = '{"t1_" if kind is COMMENTS else "t3_"}' || stored.id""")

_CONTESTED_THREADS = """
    SELECT p.theme, p.id AS post_id, p.title, c.comment_count, c.commenters, c.controversial_count
    FROM posts p
    JOIN (SELECT theme, link_id, count(*) AS comment_count,
              count(DISTINCT nullif(author, :deleted)) AS commenters,
              count_if(controversiality = 1) AS controversial_count
          FROM comments GROUP BY theme, link_id) c
      ON c.theme = p.theme AND c.link_id = 't3_' || p.id
    WHERE c.controversial_count >= :least_controversial"""


def query_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find threads with controversial comments using ad hoc SQL with named parameters."""
    args = {"deleted": DELETED, "least_controversial": 1}
    root = _get_or_create_store(Archive(spark, folder))
    return lookup.query_table(spark, root, _CONTESTED_THREADS, args)


QUERY_STORED_TABLES_SQL = f"""
    SELECT p.theme, p.id AS post_id, p.title, count(*) AS comment_count,
        count(DISTINCT c.author) FILTER (c.author <> '[deleted]') AS commenters,
        count(*) FILTER (controversiality = 1) AS controversial_count
    FROM {_POSTS} p JOIN {_COMMENTS} c ON c.theme = p.theme AND c.link_id = 't3_' || p.id
    GROUP BY ALL HAVING controversial_count >= 1"""


def query_table(spark: SparkSession, folder: str, author: str = DELETED) -> DataFrame:
    """Count one author's stored comments per theme using SQL with a positional parameter."""
    query = """
        SELECT theme, count(*) AS num_comments, count(DISTINCT link_id) AS num_comments_unique_posts
        FROM comments WHERE author = ? GROUP BY theme"""
    return lookup.query_table(
        spark, _get_or_create_store(Archive(spark, folder)), query, [author]
    )


QUERY_TABLE_SQL = f"""
    SELECT theme, count(*) AS num_comments, count(DISTINCT link_id) AS num_comments_unique_posts
    FROM {_COMMENTS} WHERE author = '[deleted]' GROUP BY theme"""


def report_from_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export a single TSV report of the requested authors among each month's 25 most active."""
    archive = Archive(spark, folder)
    path = f"{scratch_path(spark)}/report.tsv"
    root = _get_or_create_store(archive)
    authors = archive.path("author_lookups")
    result = run_report(
        spark, users.top_users_by_month, root, {"places": "25"}, authors
    )
    write_tsv(result, path, single_file=True)
    return read_tsv(spark, path, result.schema)


def export_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Export every stored thread in reading order and list the rows written."""
    rows = threads.export_threads(spark, _get_or_create_store(Archive(spark, folder)))
    return rows.select(
        "theme", "thread_id", "place", "depth", "id", "author", "content"
    )


def retrieve_study_period(
    spark: SparkSession,
    folder: str,
    start: int = 1_672_531_200,
    end: int = 1_688_169_600,
) -> DataFrame:
    """Export a period's records and their ancestors. Defaults to the first half of 2023."""
    output = scratch_path(spark)
    retrieve_period(
        spark, _get_or_create_store(Archive(spark, folder)), None, (start, end), output
    )

    def read_exported_rows(kind: RecordKind) -> DataFrame:
        content = F.col("body" if kind is COMMENTS else "title").alias("content")
        rows = read_extract(spark, output, kind)
        return rows.select(
            "line_no", "theme", "id", "author", "created_utc", content, "in_period"
        )

    return union_by_kind(read_exported_rows)


_IN_PERIOD = (
    "(created_utc >= 1672531200 AND created_utc < 1688169600) IS TRUE AS in_period"
)
RETRIEVE_STUDY_PERIOD_SQL = f"""
    WITH RECURSIVE comments AS (SELECT *, {_IN_PERIOD} FROM {_COMMENTS}),
    posts AS (SELECT *, {_IN_PERIOD} FROM {_POSTS}),
    taken AS (
        SELECT line_no, theme, link_id, parent_id FROM comments WHERE in_period
        UNION SELECT parent.line_no, parent.theme, parent.link_id, parent.parent_id
        FROM taken JOIN comments parent
          ON parent.theme = taken.theme AND 't1_' || parent.id = taken.parent_id)
    SELECT 'comments' AS kind, line_no, theme, id, author, created_utc, body AS content, in_period
    FROM comments SEMI JOIN taken USING (line_no)
    UNION ALL
    SELECT 'submissions', line_no, theme, id, author, created_utc, title, in_period FROM posts
    WHERE in_period OR EXISTS (
        FROM taken WHERE taken.theme = posts.theme AND taken.link_id = 't3_' || posts.id)"""


def erase_requested_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the requested authors from a scratch copy, load the raw delivery, and count rows."""
    archive = Archive(spark, folder)
    root = _create_store(archive)

    def select_flags(
        get_rows: Callable[[RecordTable], DataFrame], **flags: Column
    ) -> DataFrame:
        columns = ["theme", *(flag.alias(name) for name, flag in flags.items())]
        return union_by_kind(
            lambda kind: get_rows(RecordTable(spark, root, kind)).select(columns)
        )

    delivery = {
        kind: materialize(clean_lines(archive.raw(kind), kind)) for kind in KINDS
    }
    # Materialize the initial counts because the erasure deletes the underlying files.
    initial_grouped = select_flags(RecordTable.read).groupBy("kind", "theme")
    initial_counts = materialize(initial_grouped.agg(F.count("*").alias("before")))
    upkeep.erase_authors(spark, root, archive.path("author_lookups"))
    load_together(delivery, root, load_id="2")

    # Loads are append-only, so one scan gives both the post-erasure and the current row counts.
    one = F.lit(1)
    is_retained = F.col("load_id") != "2"
    counts = [
        initial_counts,
        select_flags(lambda table: delivery[table.kind], offered=one),
        select_flags(
            lambda table: table.permitted(delivery[table.kind]), permitted=one
        ),
        select_flags(
            lambda table: table.read(with_load_id=True),
            kept=is_retained.cast("int"),
            after=one,
        ),
    ]
    combined_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts
    )
    return combined_counts.groupBy("kind", "theme").agg(
        total("before").alias("stored_before"),
        (total("before") - total("kept")).alias("erased_rows"),
        (total("offered") - total("permitted")).alias("blocked_records"),
        total("after").alias("stored_after"),
    )


_IS_REQUESTED = (
    f"(author IN (SELECT author FROM author_lookups WHERE {sql.IS_USER})) IS TRUE"
)
ERASE_REQUESTED_AUTHORS_SQL = sql.union_all_kinds(lambda kind: f"""
    WITH stored AS (SELECT theme, id, {_IS_REQUESTED} AS is_out FROM {sql.stored_table(kind)})
    SELECT theme, count(*) FILTER (is_old) AS stored_before,
        count(*) FILTER (is_old AND is_out) AS erased_rows,
        count(*) FILTER (is_out AND NOT is_old) AS blocked_records,
        count(DISTINCT id) FILTER (NOT is_out) + count(*) FILTER (id IS NULL AND NOT is_out)
            AS stored_after
    FROM (SELECT *, true AS is_old FROM stored
          UNION ALL SELECT theme, id, {_IS_REQUESTED} OR coalesce(is_out, false), false
          FROM {sql.cleaned_records(kind)} LEFT JOIN stored USING (theme, id))
    GROUP BY theme""")


def _read_author_requests(archive: Archive, authors: str | None) -> DataFrame:
    return read_names(archive.spark, authors or archive.path("author_lookups"))


def _get_or_create_store(archive: Archive) -> str:
    return archive.folder if archive.is_store else _create_store(archive)


def _create_store(archive: Archive) -> str:
    root = scratch_path(archive.spark)
    load_together({kind: archive.cleaned(kind) for kind in KINDS}, root, load_id="1")
    return root


def _create_store_with_delivery(archive: Archive) -> str:
    root = _create_store(archive)
    load_delivery({kind: archive.raw(kind) for kind in KINDS}, root, load_id="2")
    return root
