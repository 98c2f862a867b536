"""Queries that run each corpus operator on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as
``<name>.parquet``. Large outputs such as token ids and archives are reported as digests.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
    xxhash64,
)

from shoptrail.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    sharding,
    token_records,
    toxicity,
    web_archive,
)
from shoptrail.llm.sketches import SimilarityConfig
from shoptrail.llm.tasks import text_bytes
from shoptrail.llm.tokenization import vocabulary_path
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.tables import table_path
from shoptrail.storage.scratch import scratch_path

RECORD_VOCABULARY = "byte_bpe_50k.json"
RECORD_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
SHARDS = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_on_labels(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit the quality model using documents labelled as high quality as the trusted corpus."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    trusted_ids = broadcast_if_small(
        labels.filter(col("quality") == 1).select("doc_id")
    )
    return quality.fit_log_ratios(docs, docs.join(trusted_ids, "doc_id", "left_semi"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes quality filtering."""
    docs = read_corpus_table(spark, data_dir)
    return quality.score_quality(docs, fit_quality_on_labels(docs, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("spans", lambda span: span.kind != secret_scan.RANDOM_KIND)
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND).alias("n_random"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _fold_id(5) == 0
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token record files and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = scratch_path(spark, "tokens")
    vocabulary = vocabulary_path(RECORD_VOCABULARY)
    token_records.write_token_records(docs, output_dir, vocabulary, RECORD_END_ID)
    return token_records.read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shards are nearly equal in byte size."""
    text = text_bytes()
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("key"),
    )
    assigned = sharding.assign_shards(
        records, col("key"), ["doc_id"], col("size"), SHARDS
    )
    return assigned.drop("key").withColumn("grown_shard", lit(None).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a web archive and read each record back through the archive index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = scratch_path(spark, "archive")
    web_archive.write_archive(pages, archive_dir)
    return web_archive.read_urls(pages, archive_dir).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000
             THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicates.group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 3, 1)),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id,
    doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with how many items match and how closely."""
    docs = read_corpus_table(spark, data_dir)
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    vocabulary = vocabulary_path(PACKING_VOCABULARY)
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, data_dir), vocabulary, PACKING_END_ID
    )
    digests = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _fold_id(3) == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _fold_id(n_folds: int) -> Column:
    """Return a document's fold. A null id gives a null fold, excluding the row from training."""
    return crc32(col("doc_id").cast("string")) % n_folds
