"""Graph analytics on the reply trees and the user reply network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.graph import communities, components, cores, influence, trees
from threadmill.queries import sql_parts as sql
from threadmill.sources.archive import Archive

_COMMENTS = sql.deduplicate_by_id("forum_comments")
_TREES = f"""
    comments AS MATERIALIZED {_COMMENTS},
    trees AS (
        SELECT id, [id] AS path, if(starts_with(parent_id, 't3_'), 'rooted', 'orphaned') AS status
        FROM comments c WHERE NOT EXISTS (FROM comments p WHERE c.parent_id = 't1_' || p.id)
        UNION ALL
        SELECT c.id, list_append(path, c.id), status
        FROM trees JOIN comments c ON c.parent_id = 't1_' || trees.id)"""


def comment_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's depth, root ancestor and whether its parent chain reaches a post."""
    return trees.comment_depths(Archive(spark, folder).comments)


COMMENT_DEPTHS_SQL = f"""
    WITH RECURSIVE {_TREES}
    SELECT id, theme, path[1] AS top_id, CAST(len(path) - 1 AS INTEGER) AS depth,
        coalesce(status, 'loop') AS status
    FROM comments LEFT JOIN trees USING (id)"""


def comment_subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's direct reply count, descendant count and subtree height."""
    return trees.comment_subtree_sizes(Archive(spark, folder).comments)


COMMENT_SUBTREE_SIZES_SQL = f"""
    WITH RECURSIVE {_TREES}
    SELECT id, theme, count(*) FILTER (steps = 1) AS direct_replies, count(*) - 1 AS descendants,
        CAST(max(steps) AS INTEGER) AS height
    FROM (SELECT unnest(path) AS id, len(path) - generate_subscripts(path, 1) AS steps FROM trees)
    JOIN comments USING (id) GROUP BY id, theme"""


def user_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank users by the replies they receive from other influential users."""
    return influence.user_influence_rank(Archive(spark, folder).comments)


def mutual_reply_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of users linked by mutual replies."""
    return components.mutual_reply_components(Archive(spark, folder).comments)


MUTUAL_REPLY_COMPONENTS_SQL = f"""
    WITH RECURSIVE replies AS MATERIALIZED (
        SELECT c.author AS a, p.author AS b
        FROM {_COMMENTS} c JOIN {_COMMENTS} p ON c.parent_id = 't1_' || p.id
        WHERE c.{sql.IS_USER} AND p.{sql.IS_USER} AND c.author <> p.author),
    mutual AS MATERIALIZED (SELECT a, b FROM replies INTERSECT SELECT b, a FROM replies),
    reached AS (
        SELECT a AS author, a AS origin FROM mutual GROUP BY a HAVING a < min(b)
        UNION SELECT b, origin FROM reached JOIN mutual ON a = author)
    SELECT author, component, count(*) OVER (PARTITION BY component) AS component_size,
        (SELECT count(*) FROM mutual WHERE a = author) AS partners
    FROM (SELECT author, min(origin) AS component FROM reached GROUP BY author)"""


def reply_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's k-core number to distinguish core users from peripheral ones."""
    return cores.reply_core_numbers(Archive(spark, folder).comments)


def reply_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly reply to one another."""
    return communities.reply_communities(Archive(spark, folder).comments)
