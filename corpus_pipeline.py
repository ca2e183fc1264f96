"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the previous stage's full output. `run`
writes each result to shared storage as Parquet, so losing an executor recomputes only part of one
stage.

Every stage except the last preserves its input columns, regardless of their names. The first stage
drops null and empty texts; later stages pass them through if given any. The second stage keeps or
drops rows with the same id together, and deduplicates them to one row per distinct text. Every
stage returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.llm import decontamination, near_duplicates, packing, pii, quality_rules
from corkwise.llm.corpus import read_corpus_table, restore_documents
from corkwise.llm.pii_examples import annotated_examples
from corkwise.llm.tokenizing import tokenize, tokenizer_path
from corkwise.session import build_session
from corkwise.sources.scratch import scratch_table
from corkwise.sources.versioned import VersionedTable


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, with thresholds calibrated on `labels`."""
    thresholds = quality_rules.calibrate(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return restore_documents(quality_rules.apply_rules(docs, thresholds).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingle similarity >= 80%)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with `benchmark`."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.remove_contaminated_documents(
        decontamination.find_contamination(docs, benchmark)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`."""
    return pii.redact(
        pii.find_personal_data(docs, pii.train(annotated_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk to a 2,048-token sequence.

    Use `packing.assemble_sequences` to concatenate the token ids of each sequence.
    """
    chunks = tokenize(docs, tokenizer_path())
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Prepare the documents of a data folder and write the finished sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    VersionedTable(spark, args.output).replace(
        packing.assemble_sequences(run(spark, args.data_dir))
    )


if __name__ == "__main__":
    main()
