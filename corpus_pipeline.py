"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output and reads its auxiliary tables (``labels``,
``benchmark``) from ``sf_dir``. All stages except the last preserve the input columns. Every stage
accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from shoptrail.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    queries,
    secret_scan,
)
from shoptrail.llm.tokenization import vocabulary_path
from shoptrail.session import build_session
from shoptrail.storage.scratch import materialize, scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or rejected by the quality model."""
    return quality.drop_low_quality(docs, queries.fit_quality_on_labels(docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus all null-id rows."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Matching is per row, regardless of id."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, benchmark)
    )


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, keeping all rows. Adjust ``n_chars``, if present, by the change in length."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    length = coalesce(F.length("text"), lit(0))
    redacted = secret_scan.redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - length)
    )
    return redacted.withColumn("n_chars", col("n_chars") + length)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents, returning each chunk's token ids, checksum, sequence and offset."""
    vocab_path = vocabulary_path(queries.PACKING_VOCABULARY)
    packed = packing.pack_pieces(
        packing.split_into_pieces(docs, vocab_path, queries.PACKING_END_ID)
    )
    return packed.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "output_dir", help="a new folder for one Parquet row per sequence"
    )
    given = parser.parse_args()
    sequences = packing.assemble_sequences(
        run(build_session("corpus-pipeline"), given.data_dir)
    )
    sequences.write.parquet(given.output_dir)
