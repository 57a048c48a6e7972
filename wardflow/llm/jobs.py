"""Predefined corpus jobs, each applying one operator to the full tables in a data directory.

The pipeline stages at the end take a documents DataFrame instead and return the next stage's input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.chat_trees import format_as_trees
from wardflow.llm.chunk_fingerprints import chunk_fingerprint
from wardflow.llm.corpus import read_corpus_table, replicate_documents
from wardflow.llm.encoding import load_tokenizer
from wardflow.llm.exact_dedup import find_exact_duplicates
from wardflow.llm.line_dedup import remove_repeated_lines
from wardflow.llm.mixing import cyclic_weights, plan_mixture
from wardflow.llm.packing import pack_documents, sequence_pieces
from wardflow.llm.passage_dedup import remove_repeated_passages
from wardflow.llm.quality import classify_quality
from wardflow.llm.simhash import find_near_duplicates
from wardflow.llm.url_filter import Rule, apply_url_rules

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_EPOCHS = 1.5
MAX_SOURCE_EPOCHS = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _classify_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(docs, labels_df.filter(~_is_held_out()))


def _plan_default_mixture(docs: DataFrame) -> DataFrame:
    return plan_mixture(
        docs, cyclic_weights(SOURCE_WEIGHTS), MIX_EPOCHS, MAX_SOURCE_EPOCHS
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third are `held_out`, and their labels are never used."""
    return _classify_documents(
        spark, _read_documents(spark, data_dir), data_dir
    ).select("doc_id", _is_held_out().alias("held_out"), "score", "predicted")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier passages of 50 or more words from each document."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`, allowing pages that match no rule."""
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES).drop(
        "url"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def conversation_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as tokenized prefix trees for training."""
    return format_as_trees(
        read_corpus_table(spark, data_dir, "conversations"), load_tokenizer()
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by its content-defined chunks, for measuring containment."""
    fingerprint = chunk_fingerprint("text").alias("fingerprint")
    return _read_documents(spark, data_dir).select("doc_id", fingerprint)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded training sequences of up to 2,048 token ids."""
    return pack_documents(_read_documents(spark, data_dir), load_tokenizer())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece within the 2,048-token training sequences."""
    return pack(spark, _read_documents(spark, data_dir), data_dir)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to sample, cycling through `SOURCE_WEIGHTS` by source."""
    return _plan_default_mixture(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: filter documents with a quality classifier trained on the labels in `data_dir`."""
    return replicate_documents(
        docs, _classify_documents(spark, docs, data_dir), F.col("predicted")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: deduplicate documents by text, ignoring whitespace."""
    return replicate_documents(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: keep the document with the smallest id in each SimHash connected component."""
    return replicate_documents(
        docs, find_near_duplicates(docs), F.expr("doc_id = component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: downsample or upsample documents to match the source weights, preserving their ids."""
    return replicate_documents(docs, _plan_default_mixture(docs), F.col("copies"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: pack all rows, including duplicates, and return the pieces with token id checksums."""
    return sequence_pieces(pack_documents(docs, load_tokenizer())).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )
