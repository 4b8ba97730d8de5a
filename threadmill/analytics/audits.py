"""Data quality audits for archive completeness and rows excluded from counts or stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.ids import is_reply_to_comment
from threadmill.functions.predicates import DELETED, has_link_id, is_user
from threadmill.functions.times import DAY, label_months, month_number
from threadmill.operators.activity import PER_THEME_KEYS, drop_null_authors
from threadmill.operators.dedup import (
    get_dated_first_records,
    dedup_first,
    get_first_records,
)
from threadmill.operators.replies import join_parent, join_post
from threadmill.operators.skew import hot_keys, replicate_for_salts, add_salt
from threadmill.schemas import COMMENTS, RecordKind
from threadmill.scratch import materialize


def theme_totals(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Count records and authors per theme, and authors who only comment, only post or do both."""
    activity = comments.select(*PER_THEME_KEYS, F.lit(True).alias("is_comment")).union(
        posts.select(*PER_THEME_KEYS, F.lit(False))
    )
    authors = activity.groupBy(*PER_THEME_KEYS).agg(
        F.count_if("is_comment").alias("comments"),
        F.count_if(~F.col("is_comment")).alias("posts"),
    )
    has_author = F.isnotnull("author")
    has_comments = authors.comments > 0
    has_posts = authors.posts > 0
    return authors.groupBy("theme").agg(
        F.sum("comments").alias("comment_count"),
        F.sum("posts").alias("post_count"),
        F.count("author").alias("authors"),
        F.count_if(has_author & ~has_posts).alias("only_commenting"),
        F.count_if(has_author & ~has_comments).alias("only_posting"),
        F.count_if(has_author & has_comments & has_posts).alias("doing_both"),
    )


def duplicate_id_audit(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Report duplicate ids within each theme and the fields that differ between the duplicates.

    Duplicates are detected using only the key columns; only matching rows are compared in full.
    """
    key_cols = ["theme", "id"]
    records_with_id = records.where(F.col("id").isNotNull())
    duplicate_keys = materialize(
        records_with_id.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    )
    hot_ids = hot_keys(records_with_id, "id")
    salted_keys = replicate_for_salts(duplicate_keys, "id", hot_ids)
    duplicates = add_salt(records_with_id, "id", hot_ids, "line_no").join(
        salted_keys, salted_keys.columns, "left_semi"
    )
    versions = duplicates.groupBy("theme", *kind.field_names).agg(
        F.count("*").alias("copies"),
        F.min("line_no").alias("kept_line_no"),
        F.max("line_no").alias("last_line_no"),
    )

    def name_if_changed(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partially_null | (F.min(name) != F.max(name)), name)

    value_cols = sorted(name for name in kind.field_names if name != "id")
    return versions.groupBy(*key_cols).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("kept_line_no").alias("kept_line_no"),
        F.max("last_line_no").alias("last_line_no"),
        F.concat_ws(",", *map(name_if_changed, value_cols)).alias("changed_fields"),
    )


def uncounted_rows_report(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Count each theme's rows by the first reason, if any, they are excluded from user counts."""
    author = F.col("author")
    outcome = (
        F.when(author.isNull(), "null_author")
        .when(author == "", "empty_author")
        .when(author == DELETED, "deleted_author")
        .when(has_link_id() if kind is COMMENTS else F.lit(True), "counted")
        .otherwise("no_link")
    )
    counts = records.groupBy("theme", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count")
    )
    theme_row_count = F.sum("row_count").over(Window.partitionBy("theme"))
    return counts.withColumn("share", F.col("row_count") / theme_row_count)


def summary_reconciliation(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return authors whose counts differ between the ranked, unfiltered and stored summaries."""

    def select_flags(df: DataFrame, **conditions: Column) -> DataFrame:
        flags = (
            condition.cast("int").alias(name) for name, condition in conditions.items()
        )
        return drop_null_authors(df).select(*PER_THEME_KEYS, *flags)

    def deduplicate(records: DataFrame) -> DataFrame:
        return dedup_first(records.select("line_no", "id", *PER_THEME_KEYS))

    def has_mismatch(table: str) -> Column:
        count_cols = [f"{summary}_{table}" for summary in ("ranked", "all", "stored")]
        return F.least(*count_cols) != F.greatest(*count_cols)

    flag_dfs = [
        select_flags(
            comments,
            ranked_comments=is_user() & has_link_id(),
            all_comments=F.lit(True),
        ),
        select_flags(deduplicate(comments), stored_comments=F.lit(True)),
        select_flags(posts, ranked_posts=is_user(), all_posts=F.lit(True)),
        select_flags(deduplicate(posts), stored_posts=F.col("id").isNotNull()),
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), flag_dfs
    )
    sums = (
        total(name).alias(name)
        for name in combined_df.columns
        if name not in PER_THEME_KEYS
    )
    return (
        combined_df.groupBy(*PER_THEME_KEYS)
        .agg(*sums)
        .where(has_mismatch("comments") | has_mismatch("posts"))
    )


def dangling_references(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Count comments per theme with a missing post, or a missing or inconsistent parent."""
    deduped_df = get_first_records(
        comments, "theme", "link_id", "parent_id", "created_utc"
    )
    joined_df = join_post(
        join_parent(deduped_df, comments, "link_id", "created_utc"), comments, posts
    )
    return joined_df.groupBy("theme").agg(
        F.count("*").alias("comment_count"),
        F.count_if(F.col("has_post").isNull()).alias("missing_post"),
        F.count_if(is_reply_to_comment() & F.col("has_parent").isNull()).alias(
            "missing_parent"
        ),
        F.count_if(F.col("link_id") != F.col("parent_link_id")).alias("link_mismatch"),
        F.count_if(F.col("created_utc") < F.col("parent_created_utc")).alias(
            "before_parent"
        ),
    )


def lookalike_authors(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Find author names that differ only in case or leading and trailing spaces.

    The summaries count these variants separately. ``main_spelling`` is the variant with the
    most records, with ties broken by ascending name.
    """
    authors = comments.select("author").union(posts.select("author")).where(is_user())
    name_window = Window.partitionBy(F.lower(F.trim("author")))
    main_spelling = F.min_by("author", F.struct(-F.col("records"), "author"))
    return (
        authors.groupBy("author")
        .agg(F.count("*").alias("records"))
        .withColumns(
            {
                "main_spelling": main_spelling.over(name_window),
                "spellings": F.count("*").over(name_window),
            }
        )
        .where(F.col("spellings") > 1)
    )


def crawl_lag(comments: DataFrame, settling_time: int = 7 * DAY) -> DataFrame:
    """Report the lag between comment creation and crawl time, by theme and month.

    Scores crawled within ``settling_time`` seconds of creation may not have stabilised, so
    months with a high ``unsettled_share`` are not comparable with other months.
    """
    lag = F.when(~F.isnan("retrieved_on"), F.col("retrieved_on") - F.col("created_utc"))
    valid_lag = F.when(lag >= 0, lag)
    monthly_stats = (
        get_dated_first_records(comments, "theme", "retrieved_on")
        .groupBy("theme", month_number().alias("month"))
        .agg(
            F.count("*").alias("comment_count"),
            F.count(valid_lag).alias("with_crawl_time"),
            (F.avg(valid_lag) / DAY).alias("mean_lag_days"),
            F.avg((valid_lag < settling_time).cast("int")).alias("unsettled_share"),
        )
    )
    return label_months(monthly_stats)
