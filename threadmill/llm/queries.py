"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

==============  ==============================================================
``documents``   ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``pages``       ``page_id``, ``url``, ``html``
``embeddings``  ``vec_id``, ``embedding``
``benchmark``   ``item_id``, ``text`` of evaluation items
``labels``      ``doc_id``, ``quality`` and ``toxic`` (0 or 1) of some documents
==============  ==============================================================
"""

from __future__ import annotations

import os
import string
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import (
    decontamination,
    html_extraction,
    language_id,
    lexical_search,
    neighbours,
    packing,
    sharding,
    token_counts,
    url_filter,
    warc,
)
from threadmill.llm.jaccard_join import JaccardJoin
from threadmill.llm.line_dedup import drop_repeated_lines
from threadmill.scratch import scratch_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
SHARD_COUNT = 40
ROW_OVERHEAD_BYTES = 16
QUERY_EVERY = 50
HITS_PER_ITEM = 50
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    vocab_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return packing.build_checksummed_layout(
        docs, vocab_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build packed token id sequences, padded with the end-of-document token."""
    vocab_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_pieces(
        docs, vocab_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    packed = packing.pack_pieces(pieces, SEQUENCE_TOKENS)
    return packing.assemble_sequences(packed, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2,048-token sequences."""
    return sequence_layout(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's unigram token count and the SentencePiece model's reference count."""
    model_path = tokenizer_file("piece_bpe_32k.model")
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_path)
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    return token_counts.count_tokens(docs, vocabulary, audit=True).drop("text")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding one more."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(manifest, SHARD_COUNT)
    resharded = sharding.assign_shards(sharded, SHARD_COUNT + 1, name="grown_shard")
    return sharding.assign_slots(resharded).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", bucket.eqNullSafe(1)
    )
    model = language_id.train_language_model(docs.where(~F.col("held_out")))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match evidence."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components by four-word shingle Jaccard similarity >= 0.85."""
    docs = read_table(spark, sf_dir, "documents")
    return JaccardJoin(docs, width=4, threshold=0.85).components()


SIMILAR_DOCUMENTS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[start : start + 3], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS own
        FROM texts),
    shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS source, b.doc_id AS target
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
    SELECT doc_id, len(own) AS n_shingles, min(other) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page URL with the listed rules, falling back to rules mined from the labels.

    The last number in a page's URL path is its document id. A page is a bad example if that
    document is labelled toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_filter.url_path(F.col("url")), r"/([0-9]+)[^0-9]*$", 1
    )
    doc_urls = pages.select("url", doc_id.try_cast("bigint").alias("doc_id")).dropna()
    is_bad = F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0))
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    listed_rules = url_filter.build_listed_rules(
        url_filter.create_rule_table(spark, URL_RULES)
    )
    rules = listed_rules.unionByName(
        url_filter.mine_rules(doc_urls.join(labels, "doc_id"))
    )
    return url_filter.classify_urls(pages, rules).drop("url")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using wrappers inferred from all pages."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.infer_wrappers(pages)
    )
    length = F.length("text").cast("bigint")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries, count=5
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record."""
    folder = scratch_path(spark)
    chunks = warc.chunk_pages(
        read_table(spark, sf_dir, "pages"), captured=datetime.now(UTC)
    )
    warc.write_archives(chunks, folder)
    # Responses use the digest of the bytes read back; revisits use the digest in their headers.
    digest = F.when(
        F.col("record_type") == "response", F.col("running_digest")
    ).otherwise(F.substring_index("payload_digest", ":", -1))
    records = warc.read_archives(spark, folder).where("is_last")
    return records.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
    SELECT * EXCLUDE (first), if(page_id > first, 'revisit', 'response') AS record_type,
        if(page_id > first, first, NULL) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
              if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS first
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    deduped = drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS key
        FROM lines),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
        FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id"""


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 (k1 = 2, b = 0.5)."""
    index = lexical_search.build_index(read_table(spark, sf_dir, "documents"))
    return lexical_search.search(
        index, read_table(spark, sf_dir, "benchmark"), HITS_PER_ITEM
    )


_TERMS = f"""unnest(regexp_extract_all(translate(text,
    '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{lexical_search.TERM}')) AS term"""
RANKED_DOCUMENTS_SQL = f"""
    WITH postings AS (
        SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
            count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY doc_id, term),
    corpus AS (SELECT count(DISTINCT doc_id) AS texts, sum(tf) AS terms FROM postings),
    scores AS (
        SELECT item_id, doc_id, CAST(sum(
            CAST(floor(1000 * ln((2 * texts + 2) / (2 * df + 1))) AS BIGINT)
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * texts // terms)))
        ) AS BIGINT) AS score
        FROM (SELECT DISTINCT item_id, {_TERMS} FROM benchmark) JOIN postings USING (term), corpus
        GROUP BY item_id, doc_id)
    SELECT item_id,
        CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
        doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= {HITS_PER_ITEM}"""
