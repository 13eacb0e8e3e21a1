"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the input columns. Every stage returns an empty table for empty input;
see `wattledger.llm` for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.execution import store
from wattledger.llm.lines import drop_repeated_lines
from wattledger.llm.pieces import encode_and_verify, load_piece_model
from wattledger.llm.quality import drop_low_quality
from wattledger.llm.queries import read_table
from wattledger.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, drop documents left empty, and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def dedupe_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table in `sf_dir`. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the round trip. Null and empty texts produce no ids."""
    return encode_and_verify(docs, load_piece_model())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", dedupe_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
