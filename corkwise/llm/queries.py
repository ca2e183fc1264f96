"""Predefined corpus jobs over a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.llm import (
    decontamination,
    language_model,
    packing,
    pii,
    quality_ranker,
    quality_rules,
    secret_scan,
)
from corkwise.llm.corpus import in_fold, read_corpus_table
from corkwise.llm.expressions import format_spans
from corkwise.llm.near_duplicates import find_near_duplicates
from corkwise.llm.odd_sketches import SimilarityConfig
from corkwise.llm.pii_examples import annotated_examples
from corkwise.llm.repeated_passages import remove_repeats
from corkwise.llm.tokenizing import tokenize, tokenizer_path


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    scores = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with cutoffs calibrated per language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cutoffs = quality_rules.calibrate(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    results = quality_rules.apply_rules(docs, cutoffs)
    return results.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have at least 80% similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII spans in every document."""
    model = pii.train(annotated_examples(spark))
    detections = pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return _span_report(detections, ["email", "ip", "card", "phone"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents into 2,048-token sequences, aiming to use the fewest."""
    chunks = tokenize(read_corpus_table(spark, data_dir, "documents"), tokenizer_path())
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labelled = secret_scan.example_credentials(spark).union(
        secret_scan.assigned_credentials(docs)
    )
    detections = secret_scan.find_secrets(docs, secret_scan.train(labelled, docs))
    return _span_report(detections, ["assign", "access", "hex"])


def pairwise_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a ranker trained on two thirds of the labels."""
    held_out = in_fold(3, 1)
    scored = quality_ranker.classify_by_labels(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels").where(~held_out),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 400-byte substrings."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _span_report(detections: DataFrame, kinds: list[str]) -> DataFrame:
    """Report per-kind counts and a SHA-256 digest of `certain_spans`, plus the full span list."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("certain_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(F.col("certain_spans")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
