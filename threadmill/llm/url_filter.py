"""URL filtering with allowlist/blocklist rules and rules mined from labelled URLs.

Both kinds are stored in one table, indexed by a single *anchor* token. Each URL is joined to that
index on its tokens and checked only against the resulting rules. Everything here runs in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.llm.frames import skew_safe_join, unique_column_name
from threadmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from threadmill.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_MAX_DNS_LABELS = 127


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column, max_labels: int = _MAX_DNS_LABELS) -> Column:
    """Return domain suffixes of up to ``max_labels`` labels, plus host, path and query words."""
    host = url_host(url)
    depths = F.sequence(F.lit(1), F.least(_label_count(host), F.lit(max_labels)))
    host_suffix = partial(F.call_function, "substring_index", host, F.lit("."))
    domains = F.transform(depths, lambda depth: host_suffix(-depth))
    words = (
        _prefix_with_tag(
            tag,
            F.regexp_extract_all(
                F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
            ),
        )
        for group, tag in enumerate(("host", "path", "query"), 1)
    )
    return F.array_distinct(F.concat(_prefix_with_tag("site", domains), *words))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the input to :func:`build_listed_rules` from a few ``(verdict, host, path)`` rules."""
    entries = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(entries))
        .toDF("verdict", "host", "path")
    )


def build_listed_rules(entries: DataFrame) -> DataFrame:
    """Build rules from a table of any size with ``verdict``, ``host`` and ``path`` columns.

    Each rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    A null path matches every path. Entries with a null host or verdict are dropped.
    """
    host = url_host(F.concat(F.lit("://"), "host"))
    prefix = F.coalesce("path", F.lit(""))
    return entries.dropna(subset=["host", "verdict"]).select(
        F.concat(F.lit("site:"), host).alias("anchor"),
        F.array().cast("array<string>").alias("tokens"),
        prefix.alias("prefix"),
        F.lit(True).alias("is_listed"),
        F.length(F.concat(host, prefix)).cast("double").alias("strength"),
        "verdict",
        F.concat(host, prefix).alias("name"),
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine block rules from ``url`` and boolean ``is_bad``, ignoring rows where either is null.

    A rule is a token set of any size that occurs in at least a ``min_support`` fraction of the bad
    URLs, and in at least ``min_count`` of them. Its ``strength`` is the fraction of matching URLs
    that are bad, and must reach ``min_confidence``. Supersets of other rules are pruned as
    redundant. URLs may be of any length. Duplicate rows are each counted, and input without bad
    URLs produces no rules.

    FP-growth enumerates every subset of a frequent basket. Tokens that occur in exactly the same
    bad URLs, such as the words in one site's links, are therefore merged into one item. Rules
    containing a merged item are then reduced to their minimal token sets.
    """
    baskets, (url_count, bad_count) = materialize_with_metric(
        labelled_urls.select("url", "is_bad")
        .dropna()
        .groupBy(url_tokens(F.col("url")).alias("held"))
        .agg(F.count("*").alias("urls"), F.count_if("is_bad").alias("bad")),
        F.array(total("urls"), total("bad")),
    )
    min_support_count = max(min_count, math.ceil(min_support * bad_count), 1)
    bad_baskets_hash = F.bit_xor(F.when(F.col("bad") > 0, F.xxhash64("held")))
    frequent_tokens = materialize(
        baskets.withColumn("token", F.explode("held"))
        .groupBy("token")
        .agg(
            F.sum("urls").alias("urls"),
            F.sum("bad").alias("bad"),
            bad_baskets_hash.alias("item"),
        )
        .where(F.col("bad") >= min_support_count)
    )
    confidence = F.col("bad") / F.col("urls")
    is_rule = (F.col("bad") >= min_support_count) & (confidence >= min_confidence)
    # Tokens that are already rules, or occur in every good URL, cannot be in a longer minimal rule.
    candidate_tokens = frequent_tokens.where(
        ~is_rule & (F.col("urls") - F.col("bad") < url_count - bad_count)
    )
    mined_rules, merged_count = materialize_with_metric(
        _count_support(
            baskets, _frequent_itemsets(baskets, candidate_tokens, min_support_count)
        ).where(is_rule),
        F.count_if("is_merged"),
    )
    single_token_columns = {"anchor": F.col("token"), "tokens": F.array("token")}
    rule_dfs = [
        frequent_tokens.where(is_rule).withColumns(single_token_columns),
        mined_rules.where(~F.col("is_merged")),
    ]
    if merged_count:
        rule_dfs += _iter_minimal_rules(
            baskets, mined_rules.where("is_merged"), candidate_tokens, is_rule
        )
    projected_dfs = (df.select("anchor", "tokens", "urls", "bad") for df in rule_dfs)
    rules = materialize(reduce(DataFrame.union, projected_dfs).distinct())
    supersets = _match_rules(rules.select(F.col("tokens").alias("held")), rules).where(
        F.size("tokens") < F.size("held")
    )
    minimal_rules = rules.join(
        supersets.select(F.col("held").alias("tokens")), "tokens", "anti"
    )
    return minimal_rules.select(
        "anchor",
        "tokens",
        F.lit("").alias("prefix"),
        F.lit(False).alias("is_listed"),
        confidence.alias("strength"),
        F.lit(BLOCK).alias("verdict"),
        F.array_join("tokens", " & ").alias("name"),
    )


def classify_urls(df: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to each row.

    ``rules`` is a union of listed and mined rules. The longest matching listed ``rule`` takes
    precedence, and ties resolve to block. Otherwise, a URL is blocked if any mined rule matches.
    The highest-confidence mined rule is reported, with ties broken by name in descending order.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated,
    duplicate rows are preserved, and empty input produces empty output. Existing columns with the
    output names are overwritten.
    """
    label_count = F.array_max(
        F.transform(F.array_append("tokens", F.col("anchor")), _label_count)
    )
    rules, max_labels = materialize_with_metric(rules, F.max(label_count))
    tokens = url_tokens(F.col("url"), max_labels or 1)
    join_key = unique_column_name(df, "address")
    match_col = unique_column_name(df, "found")
    keyed_df = df.withColumn(
        join_key, F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    )
    urls = keyed_df.select(F.col(join_key).alias("url")).withColumn("held", tokens)
    priority = F.struct("strength", "verdict", "name")
    best_rules = F.struct(
        F.max(F.when(F.col("is_listed"), priority)).alias("listed"),
        F.max(F.when(~F.col("is_listed"), priority)).alias("mined"),
    )
    matches = _match_rules(urls, rules).where(
        F.startswith(url_path(F.col("url")), "prefix")
    )
    best_matches = matches.groupBy(F.col("url").alias(join_key)).agg(
        best_rules.alias(match_col)
    )

    salt_col = unique_column_name(keyed_df, "spread")
    salted_df = keyed_df.withColumn(salt_col, F.xxhash64(F.to_json(F.struct("*"))))
    listed_rule = F.col(match_col)["listed"]
    mined_rule = F.col(match_col)["mined"]
    output_columns = {
        "host": url_host(F.col(join_key)),
        "path": url_path(F.col(join_key)),
        "rule": listed_rule["name"],
        "verdict": F.coalesce(
            listed_rule["verdict"], mined_rule["verdict"], F.lit(ALLOW)
        ),
        "mined_rule": mined_rule["name"],
        "confidence": mined_rule["strength"],
    }
    joined_df = skew_safe_join(
        salted_df, best_matches, join_key, spread_by=salt_col, how="left"
    )
    return joined_df.withColumns(output_columns).drop(join_key, match_col, salt_col)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _prefix_with_tag(tag: str, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(f"{tag}:"), value))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose ``tokens`` are a subset of its ``held`` tokens."""
    postings = baskets.withColumn("anchor", F.explode("held"))
    candidates = skew_safe_join(postings, rules, "anchor", spread_by=baskets.columns[0])
    return candidates.where(
        F.forall("tokens", lambda token: F.array_contains("held", token))
    )


def _count_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``urls`` and ``bad``, the counts of all and of bad URLs matching each candidate.

    A few baskets can match many candidates, so even small inputs are spread over all partitions.
    """
    repartitioned = baskets.repartition(
        shuffle_partitions(baskets.sparkSession), "held"
    )
    totals = (F.sum(name).alias(name) for name in ("urls", "bad"))
    return (
        _match_rules(repartitioned, candidates)
        .groupBy(*candidates.columns)
        .agg(*totals)
    )


def _frequent_itemsets(
    baskets: DataFrame, frequent_tokens: DataFrame, min_count: int
) -> DataFrame:
    """Return sorted ``tokens`` and ``anchor`` for itemsets in at least ``min_count`` bad URLs."""
    basket_tokens = baskets.where("bad > 0").select(
        F.xxhash64("held").alias("basket"), "bad", F.explode("held").alias("token")
    )
    item_baskets, transaction_count = materialize_with_metric(
        skew_safe_join(
            basket_tokens,
            frequent_tokens.select("token", "item"),
            "token",
            spread_by="basket",
        )
        .groupBy("basket", "bad")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .groupBy("items")
        # Cap copies at the support threshold; more would not change which itemsets are frequent.
        .agg(F.least(F.sum("bad"), F.lit(min_count)).alias("copies")),
        total("copies"),
    )
    itemsets = item_baskets.limit(0)
    if transaction_count >= min_count:
        num_partitions = shuffle_partitions(baskets.sparkSession)
        transactions = item_baskets.select(
            "items", F.explode(F.sequence(F.lit(1), "copies"))
        )
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / transaction_count,
            numPartitions=num_partitions,
        )
        itemsets = fp_growth.fit(transactions).freqItemsets
    itemset_members = itemsets.select("items", F.explode("items").alias("item"))
    return (
        skew_safe_join(itemset_members, frequent_tokens, "item", spread_by="items")
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.min(F.struct("urls", "token"))["token"].alias("anchor"),
        )
        .select(
            "anchor", "tokens", (F.size("tokens") > F.size("items")).alias("is_merged")
        )
    )


def _iter_minimal_rules(
    baskets: DataFrame, rules: DataFrame, frequent_tokens: DataFrame, is_rule: Column
) -> Iterator[DataFrame]:
    """Yield the minimal rules contained in ``rules``, one DataFrame per length, shortest first.

    No proper subset of a minimal rule is a rule. Each token must also exclude a good URL that the
    other tokens match, or dropping it would not lower the confidence. Only candidates that meet
    both conditions are extended.
    """
    good_count = (F.col("urls") - F.col("bad")).alias("good")
    rarest = F.struct("urls", "token")
    anchor = F.col("rarest")["token"].alias("anchor")
    rule_baskets = rules.select("tokens").toDF("held")
    frontier = frequent_tokens.select(
        F.array("token").alias("tokens"), rarest.alias("rarest"), good_count
    )
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    while True:
        candidates, candidate_count = materialize_with_count(
            _match_rules(rule_baskets, frontier.select("tokens", anchor))
            .withColumn("next", F.explode("held"))
            .where(F.col("next") > F.element_at("tokens", -1))
            .select(F.array_append("tokens", F.col("next")).alias("tokens"))
            .distinct()
            .withColumn("part", F.explode(subsets))
            .join(frontier.withColumnRenamed("tokens", "part"), "part")
            .groupBy("tokens")
            .agg(
                F.count("*").alias("parts"),
                F.min("good").alias("good_before"),
                F.min("rarest").alias("rarest"),
            )
            .where(F.col("parts") == F.size("tokens"))
        )
        if not candidate_count:
            return
        support_counts = _count_support(baskets, candidates.select("*", anchor))
        support_counts = materialize(
            support_counts.where(good_count < F.col("good_before"))
        )
        yield support_counts.where(is_rule)
        frontier = support_counts.where(~is_rule).select("tokens", "rarest", good_count)
