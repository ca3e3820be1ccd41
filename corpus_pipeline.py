"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage's output is materialized in the shared folder and read back by the next stage, so losing
an executor recomputes only part of one stage. Every stage reads texts without truncation, ignores
columns outside the document schema, breaks ties by id or by a deterministic hash, and returns empty
output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from clickmart.llm.jaccard import drop_near_duplicates
from clickmart.llm.mixing import MixtureConfig, mix_sources
from clickmart.llm.packing import pack_pieces
from clickmart.llm.queries import SEQUENCE_TOKENS, checksummed_pieces, grade_by_labels
from clickmart.llm.secret_scan import redact_secrets, scan_secrets
from clickmart.llm.tables import read_corpus
from clickmart.session import build_session, materialize, tidy_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
    "ids",
)

# Cap sampling at one epoch to avoid reintroducing duplicates after deduplication. Sources are
# balanced as evenly as possible within a budget of 80% of the tokens.
SINGLE_PASS = MixtureConfig(target_entropy=1.0, max_epochs=1.0, budget=0.8)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or toxic, or that contain no words.

    The classifier is trained on the labels in ``sf_dir`` and scores each row independently, using
    only its text. If there are no labels, every document that contains words is kept.
    """
    classified = grade_by_labels(docs, read_corpus(spark, sf_dir, "labels"))
    return classified.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one row per id.

    Texts with no words are never near-duplicates and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. All rows are kept, unchanged if free of secrets."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    redacted = redact_secrets(scan_secrets(docs))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, treating null as its own source. Each id is sampled at most once.

    Rows with a null id or no words are excluded.
    """
    return mix_sources(docs, SINGLE_PASS).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with token ids, into sequences.

    Null text is treated as empty.
    """
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each),
    ("secret_scan", redact),
    ("temperature_mix", balance_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the placed pieces")
    args = parser.parse_args()
    spark = build_session("clickmart-corpus")
    with tidy_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
