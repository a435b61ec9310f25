"""Query plans that apply the corpus operators to the ``documents``, ``pages`` and ``benchmark`` tables.

Each plan returns one compact row per document or page. Where an operator outputs a full text or token list, the
row holds its SHA-256 digest, which is enough to audit a run or to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from dewline.llm.bpe import ByteBpe, tokenizer_path
from dewline.llm.decontamination import find_benchmark_overlap
from dewline.llm.html_extraction import extract_main_text
from dewline.llm.near_duplicates import find_near_duplicate_groups
from dewline.llm.personal_data import PII_KINDS, LEARNED_KIND, find_personal_data
from dewline.llm.quality_classifier import classify_documents, train_quality_model
from dewline.llm.quality_rules import evaluate_quality_rules
from dewline.llm.repeated_phrases import remove_repeated_phrases
from dewline.llm.suffix_sorting import remove_repeated_bytes
from dewline.llm.warc import read_warc, resolve_revisits, write_warc
from dewline.sources.tables import table_path
from dewline.sources.workspace import new_work_folder

VOCABULARY = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85 percent similarity of five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), percent=85
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first occurrence, and return removal counts per document."""
    deduplicated = remove_repeated_phrases(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, with a classifier trained on the unlabelled corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return classify_documents(docs, train_quality_model(docs)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the quality rules for its language and source."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    violated_rules = concat_ws(",", "broken_rules").alias("broken_rules")
    rule_results = evaluate_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    )
    return rule_results.select(
        "doc_id", *signal_cols, "base_failed", "kept", violated_rules
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the record metadata."""
    warc_dir = new_work_folder(spark, "warc")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), warc_dir, least_revisit_bytes=0
    )
    records = resolve_revisits(read_warc(spark, warc_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    overlaps = find_benchmark_overlap(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )
    return overlaps.select(
        "doc_id",
        "overlap.n_words",
        _array_size("overlap.hit_words").alias("n_hit"),
        _array_size("overlap.item_ids").alias("n_items"),
        _array_sha256(col("overlap.item_ids")).alias("items_sha256"),
        (size("overlap.hit_words") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal counts per document."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), window=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with a count for each validated PII kind."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_spans(kind_name: str) -> Column:
        return _array_size(
            F.filter("spans", lambda span: span["kind"] == kind_name)
        ).alias(f"n_{kind_name}")

    detections = find_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return detections.select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS),
        _array_sha256(
            format_spans(F.filter("spans", lambda span: span["kind"] != LEARNED_KIND))
        ).alias("base_sha256"),
        concat_ws(",", format_spans(col("spans"))).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = ByteBpe(spark, tokenizer_path(VOCABULARY))
    return tokenizer.encode(
        read_corpus_table(spark, data_dir, "documents"), decoded=True
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _array_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _array_sha256(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)
