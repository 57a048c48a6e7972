"""Corpus table schemas and document transformations shared by several operators."""

from math import ceil, inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import temporary_settings
from wardflow.sources.tables import read_validated_parquet, table_path
from wardflow.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_RANGES = 50_000
_SAMPLED_IDS_PER_RANGE = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in `SCHEMAS` from `data_dir`."""
    return read_validated_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its upstream shuffle files.

    Shuffling texts writes as much data as the corpus itself, and Spark would otherwise retain the
    files until a later garbage collection.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`, preferring the longest text, then the one sorting last.

    Checks for duplicate ids first to avoid shuffling texts when the ids are already unique.
    """
    non_null_df = docs.filter(F.isnotnull("doc_id"))
    if non_null_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return non_null_df
    text = null_to_empty("text")
    candidates_df = non_null_df.select(
        "doc_id", F.struct("*").alias("row"), text.alias("text")
    )
    sort_key = F.struct(F.length("text"), "text", F.to_json("row"))
    return (
        candidates_df.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by `doc_id`, with null texts as empty strings."""
    return deduplicate_by_doc_id(
        docs.select("doc_id", null_to_empty("text").alias("text"))
    )


def replicate_documents(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Replicate each document, with all its columns, according to its row in `decisions_df`.

    `copies` is an expression on `decisions_df`: either a count or a predicate that keeps one copy.
    """
    copy_counts_df = decisions_df.select(
        "doc_id", copies.cast("int").alias("copies")
    ).filter("copies > 0")
    return (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(copy_counts_df, "doc_id")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def with_id_range(df: DataFrame, rows_per_range: int) -> tuple[DataFrame, int]:
    """Bucket `doc_id` into evenly sized ranges; return `df` with `id_range` and the range count.

    Ranges are numbered from 0, and null ids go in the last one. Unlike with `repartitionByRange`,
    the boundaries depend only on the ids, so they are deterministic across runs. They come from a
    hash-based sample of at most a few million ids: the range count is capped at `_MAX_RANGES`,
    beyond which the ranges get larger instead.
    """
    n_rows = df.count()
    n_ranges = min(max(ceil(n_rows / rows_per_range), 1), _MAX_RANGES)
    sample_modulus = max(n_rows // (n_ranges * _SAMPLED_IDS_PER_RANGE), 1)
    sample_df = (
        df.filter(F.isnotnull("doc_id") & (F.xxhash64("doc_id") % sample_modulus == 0))
        .select(F.col("doc_id").cast("double"))
        .distinct()
    )
    sampled_ids = np.sort(sample_df.toArrow()["doc_id"].to_numpy())
    bounds = [
        float(part[0])
        for part in np.array_split(sampled_ids, n_ranges)[1:]
        if len(part)
    ]
    if not bounds:
        return df.withColumn("id_range", F.lit(0)), 1
    bucketizer = Bucketizer(
        splits=[-inf, *bounds, inf], inputCol="id_order", outputCol="id_range"
    )
    keyed_df = df.withColumn(
        "id_order", F.coalesce(F.col("doc_id").cast("double"), F.lit(inf))
    )
    bucketed_df = bucketizer.transform(keyed_df).withColumn(
        "id_range", F.col("id_range").cast("int")
    )
    return bucketed_df.drop("id_order"), len(bounds) + 1
