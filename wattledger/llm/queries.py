"""Queries that run each corpus operator with its production parameters on a full table from a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from wattledger.functions import named
from wattledger.llm.decontamination import flag_contaminated
from wattledger.llm.documents import text_or_empty, extract_words
from wattledger.llm.execution import store
from wattledger.llm.katz import train_katz
from wattledger.llm.katz_scoring import score_documents
from wattledger.llm.lines import delete_repeated_lines
from wattledger.llm.pieces import encode_and_verify, load_piece_model
from wattledger.llm.quality import COUNT_COLUMNS, evaluate_quality
from wattledger.llm.sequences import pack_sequences, explode_sequence_pieces
from wattledger.llm.sharding import assign_shards, write_shards
from wattledger.llm.simhash import find_near_duplicate_groups
from wattledger.llm.substrings import remove_repeated_passages
from wattledger.llm.tokenizing import tokenize_texts
from wattledger.llm.urls import filter_urls
from wattledger.llm.warc_reader import read_warc
from wattledger.llm.warc_writer import payload_digest, write_warc
from wattledger.operators.joins import attach
from wattledger.scratch import scratch_path

NUM_SHARDS = 16
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0
# Hold out one in five documents from training. Documents with a null id are never held out.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 1"
URL_RULES = """VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
    AS rules(verdict, host, path)"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a Katz trigram model on the training split and score every document with it."""
    docs = read_table(spark, folder, "documents")
    model = train_katz(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "score_per_token",
    )


def dedupe_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a lower id, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_removed", extract_words().alias("kept")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's propagated trust score."""
    classified = filter_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, keeping the first occurrence."""
    cleaned = delete_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "reparameterised",
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents as `kept` if they pass the fixed thresholds and are not outliers for their language and source."""
    evaluated = evaluate_quality(read_table(spark, folder, "documents"))
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def archive_pages(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return each record's metadata.

    A revisit record reports the payload size and digest of the response record it refers to.
    """
    path = output or scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), path)
    payload_columns = named(
        payload_bytes=length("payload").cast("long"),
        payload_digest=payload_digest(col("payload")),
    )
    metadata = read_warc(spark, path).select(
        "page_id", "record_type", "record_id", "refers_to", *payload_columns
    )
    records = store(metadata, "archived_records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS response",
        "page_id AS response_page",
        "payload_bytes",
        "payload_digest",
    )
    response_refs = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to, record_id) AS response"
    )
    return attach(response_refs, responses.distinct(), ["response"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def encode_documents(
    spark: SparkSession, folder: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids and report whether they decode back to the original text."""
    return encode_and_verify(
        read_table(spark, folder, "documents"), load_piece_model(model_path)
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the id of the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def shard_documents(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts, write them, and return a manifest of their contents."""
    assigned = assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS)
    content = text_or_empty().cast("binary")
    return write_shards(assigned, output or scratch_path(spark, "shards")).select(
        "doc_id",
        *named(
            size=length(content).cast("long") + 1,
            text_crc32=crc32(content),
            law=lit("rows"),
        ),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(
    spark: SparkSession, folder: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize all documents, pack them into training sequences, and return one row per packed document segment."""
    docs = tokenize_texts(
        read_table(spark, folder, "documents"), end_id=EOS_TOKEN_ID, path=tokenizer_path
    )
    return explode_sequence_pieces(pack_sequences(docs, SEQUENCE_LENGTH)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_bytes) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
