"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mask PII and tokenise.

Every stage except the last returns the ``documents`` columns and drops any others. All stages accept an empty
table, process text of any length without truncation, and are unaffected by a null ``lang``, ``source`` or ``n_chars``.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from dewline.llm.bpe import ByteBpe, tokenizer_path
from dewline.llm.decontamination import find_benchmark_overlap
from dewline.llm.frames import filter_by_ids, deduplicate_by_id, stored
from dewline.llm.near_duplicates import find_near_duplicate_groups
from dewline.llm.personal_data import find_personal_data, mask_spans
from dewline.llm.plans import VOCABULARY, read_corpus_table
from dewline.llm.quality_classifier import classify_documents, train_quality_model
from dewline.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on these documents. Drops null and blank text; ids are ignored."""
    docs = docs.select(COLUMNS)
    return (
        classify_documents(docs, train_quality_model(docs))
        .filter("kept")
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 80 percent similarity of five-word shingles.

    Documents with no words never match and are kept. If rows share an id, the one that sorts highest is kept.
    Rows with a null id are dropped because they cannot be distinguished from their duplicates.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS), "doc_id")
    duplicates = find_near_duplicate_groups(docs, percent=80).filter(~col("kept"))
    return filter_by_ids(
        docs, stored(duplicates.select("doc_id"), "duplicates"), "anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Keeps null text; ids are ignored."""
    with_overlap = find_benchmark_overlap(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return with_overlap.filter(size("overlap.hit_words") == 0).select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder such as ``[EMAIL]`` and update ``n_chars``. Keeps all rows, even null text."""
    masked = find_personal_data(docs.select(COLUMNS)).withColumn(
        "text", mask_spans(col("text"), col("spans"))
    )
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return ``doc_id``, ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = ByteBpe(spark, tokenizer_path(VOCABULARY)).encode(docs)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
