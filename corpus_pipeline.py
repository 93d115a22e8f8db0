"""Corpus preparation pipeline, from raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the document schema.

Texts are evaluated without truncation, extra columns pass through regardless of name, and empty
input produces empty output. Duplicate rows are removed in the near-duplicate stage; every other
stage treats them identically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import remove_contamination
from holdfast.llm.language import drop_unidentified, fit_language_model
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import drop_poor_quality, fit_quality_model
from holdfast.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT, read_table
from holdfast.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier; keep all if no examples are low quality."""
    return drop_poor_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null text or text without letters."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID per group."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop documents with no remaining content."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return remove_contamination(docs, benchmark_df, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, checksum and sequence position."""
    chunks_df = pack_documents(docs, BYTE_TOKENIZER, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
