"""Queries that run each operator over the full tables of a corpus with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from clickmart.llm.chat import format_conversations, parse_turns, extract_trained_text
from clickmart.llm.embedding_dedup import embedding_components
from clickmart.llm.jaccard import jaccard_clusters
from clickmart.llm.mixing import plan_mixture
from clickmart.llm.nearest import nearest_neighbours
from clickmart.llm.packing import tokenize_and_split, pack_pieces
from clickmart.llm.passages import remove_repeated_passages
from clickmart.llm.quality import fit_quality_model, grade_documents
from clickmart.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from clickmart.llm.sharding import assign_shards
from clickmart.llm.tables import read_corpus

JUNK, TOXIC, CLEAN = GRADES = range(3)

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the pattern-based findings.

    Pattern-based spans cover the whole match, so an assignment starts at its keyword.
    """
    kinds = [rule.kind for rule in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(
        read_corpus(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def grade_by_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents as junk, well written but toxic, or clean, and flag clean ones as ``kept``.

    Labels whose grade is undetermined because of nulls are excluded from training.
    """
    quality, toxic = col("quality"), col("toxic")
    toxicity_grade = when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    ratings = labels.select("doc_id", grade.alias("grade"))
    return grade_documents(
        documents, fit_quality_model(documents, ratings, len(GRADES)), CLEAN
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and the probability that it is clean."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    graded = grade_by_labels(documents, labels)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every 20th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in passages duplicated from earlier documents, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    # Match all whitespace except a single space, which is by far the most common and needs no change.
    whitespace_pattern = r"\s{2,}|[\x09-\x0D]"
    normalized = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with the spans of the assistant's turns."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then audit the output by parsing and hashing its turns and loss text."""
    formatted = col("formatted")
    parsed = format_conversations(conversations).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        extract_trained_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_clusters(read_corpus(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shard and slot of every document, with its stored size and checksum."""
    encoded = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(encoded).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(encoded).alias("text_crc32"),
    )
    shard_exprs = (
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )
    return assign_shards(manifest, NUM_SHARDS).selectExpr(
        *manifest.columns, *shard_exprs
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many tokens as the corpus has, downsampling large sources and upsampling small ones."""
    return plan_mixture(read_corpus(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity, and keep one per cluster."""
    return embedding_components(read_corpus(spark, data_dir, "embeddings"))


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a sequence, each with a checksum of its token ids."""
    pieces = tokenize_and_split(documents, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences, and return each piece's sequence and offset."""
    pieces = checksummed_pieces(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


QUERIES = (
    secret_scan,
    quality_classifier,
    neighbour_search,
    substring_dedup,
    formatted_chats,
    jaccard_join,
    shuffled_shards,
    temperature_mix,
    embedding_near_dedup,
    best_fit_packing,
)
