"""Exact deduplication using counting quotient filters, with byte-for-byte verification.

Each partition pre-aggregates its text fingerprints into one filter per shard of the fingerprint
space, so a text repeated a million times is shuffled as a single counter. The filters are then
merged by shard, and only texts whose fingerprint occurs more than once are compared.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import arrow_schema
from wardflow.llm.corpus import (
    WHITE_SPACE,
    select_document_texts,
    checkpoint_to_scratch,
)
from wardflow.llm.quotient_filter import FILTER_SCHEMA, CountingQuotientFilter
from wardflow.operators.joins import skew_join

_DIGEST_BITS = 60
_FINGERPRINTS_PER_SHARD = 1 << 20
_MIN_SHARD_BITS = 4
_BATCHES_PER_CHUNK = 256


def _find_duplicate_fingerprints(df: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once in `df`, which should be materialized.

    Fingerprints must be less than `2 ** fingerprint_bits`. The row count sets the number of shards.
    """
    shard_bits = (df.count() // _FINGERPRINTS_PER_SHARD).bit_length()
    key_bits = max(fingerprint_bits - max(shard_bits, _MIN_SHARD_BITS), 0)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while columns := [batch[0] for batch in islice(batches, _BATCHES_PER_CHUNK)]:
            fingerprints, counts = np.unique(
                np.concatenate(columns), return_counts=True
            )
            shards, keys = np.divmod(fingerprints, 1 << key_bits)
            shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
            rows = [
                CountingQuotientFilter.from_sorted(
                    keys[start:stop], counts[start:stop], key_bits
                )._asdict()
                | {"shard": shards[start]}
                for start, stop in pairwise([*shard_starts, len(keys)])
            ]
            yield pa.RecordBatch.from_pylist(rows, filter_schema)

    def find_shard_duplicates(table: pa.Table) -> pa.Table:
        filters = [
            CountingQuotientFilter(**row)
            for row in table.drop_columns("shard").to_pylist()
        ]
        keys, counts = CountingQuotientFilter.merged(filters).items()
        return pa.table(
            {"fingerprint": table["shard"][0].as_py() << key_bits | keys[counts > 1]}
        )

    schema = f"{FILTER_SCHEMA}, shard bigint"
    filter_schema = arrow_schema(schema)
    filters_df = df.select("fingerprint").mapInArrow(build_filters, schema)
    return filters_df.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint bigint"
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the document with the most code points, breaking ties by smallest `doc_id`.
    Null, empty and blank texts form one group. Returns one row per distinct document: `doc_id`,
    `keep_id`, `group_size`, `kept`, and `text_sha256` (the digest of its text without whitespace).

    `fingerprint_bits` (at most 60) does not affect the result; fewer bits only add comparisons.
    """
    if not 0 < fingerprint_bits <= _DIGEST_BITS:
        raise ValueError(f"fingerprint_bits must be from 1 to {_DIGEST_BITS}")
    texts_df = select_document_texts(docs)
    normalized_text = F.regexp_replace("text", WHITE_SPACE, "").cast("binary")
    leading_bits = F.conv(
        F.substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10
    ).cast("bigint")
    digests_df = checkpoint_to_scratch(
        texts_df.select("doc_id", F.sha2(normalized_text, 256).alias("text_sha256")),
        "digests",
    ).withColumn(
        "fingerprint", F.shiftright(leading_bits, _DIGEST_BITS - fingerprint_bits)
    )

    duplicate_keys_df = checkpoint_to_scratch(
        _find_duplicate_fingerprints(digests_df, fingerprint_bits), "repeated"
    )
    candidate_ids_df = digests_df.join(
        duplicate_keys_df, "fingerprint", "left_semi"
    ).select("doc_id")
    candidates_df = checkpoint_to_scratch(
        texts_df.join(candidate_ids_df, "doc_id", "left_semi").select(
            "doc_id", F.length("text").alias("length"), normalized_text.alias("content")
        ),
        "suspects",
    )
    groups_df = candidates_df.groupBy("content").agg(
        F.min_by("doc_id", F.struct(-F.col("length"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    verified_df = skew_join(candidates_df, groups_df, "content").select(
        "doc_id", "keep_id", "group_size"
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return digests_df.join(verified_df, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
