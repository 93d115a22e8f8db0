"""Queries that run each operator on the full corpus in a data directory, with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Each classifier excludes one fold of the
documents from training and marks it ``held_out`` so that it can be used to measure accuracy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.labelled import in_fold
from holdfast.llm.language import fit_language_model, identify_language
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.near_duplicates import near_duplicate_groups
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import fit_quality_model, score_quality
from holdfast.llm.token_counts import count_section_tokens, sentence_lengths
from holdfast.llm.token_store import read_token_store, write_token_store
from holdfast.llm.toxicity import fit_toxicity_model, score_toxicity
from holdfast.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the keep threshold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is flagged."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its confidence and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    scored = identify_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a digest of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_path: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write the token store, then read back each document's offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    store_dir = store_dir or new_scratch_path(spark)
    write_token_store(documents, store_dir, tokenizer_path, END_OF_DOCUMENT)
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with each match's coverage and span."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "matches")


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str = BYTE_TOKENIZER
) -> DataFrame:
    """Count tokens per sentence, assigning each token to the sentence it overlaps most."""
    documents = read_table(spark, data_dir, "documents")
    token_counts = count_section_tokens(
        documents, sentence_lengths(F.col("text")), tokenizer_path
    )
    sentences = F.posexplode("sections").alias("sentence", "counts")
    exploded = token_counts.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), sentences
    )
    return exploded.select("doc_id", "sentence", "counts.*", "doc_tokens")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str = BYTE_TOKENIZER
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with its checksum."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
