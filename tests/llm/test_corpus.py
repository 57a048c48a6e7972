"""Tests for the transformations shared by corpus operators."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df, rows_of
from tests.llm.corpora import make_documents_df
from wardflow.llm.corpus import (
    deduplicate_by_doc_id,
    replicate_documents,
    with_id_range,
)
from wardflow.llm.union_find import add_edges, find_connected_components


def test_deduplicate_by_doc_id_keeps_longest_text(spark):
    rows = [(1, "b"), (1, "aa"), (1, None), (2, None), (2, None), (None, "lost")]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    assert rows_of(deduplicate_by_doc_id(docs)) == [(1, "aa"), (2, None)]


def test_replicate_documents_preserves_schema(spark):
    docs = make_documents_df(spark, {1: "a", 2: "b", 3: None})
    copy_counts = make_df(spark, "doc_id bigint, times int", [(1, 2), (2, 0), (3, 1)])
    replicated_df = replicate_documents(docs, copy_counts, F.col("times"))
    assert replicated_df.dtypes == docs.dtypes
    assert rows_of(replicated_df, "doc_id", "text") == [(1, "a"), (1, "a"), (3, None)]


def test_id_ranges_are_ordered_balanced_and_independent_of_partitioning(spark):
    ids = spark.range(20_000).selectExpr(
        "if(id = 7, NULL, id * id * id - 1000) AS doc_id"
    )
    ranges_df, n_ranges = with_id_range(ids, 2_000)
    null_id_row, *rows = rows_of(ranges_df)
    range_ids = [range_id for _, range_id in rows]
    assert null_id_row == (None, n_ranges - 1) and range_ids == sorted(range_ids)
    assert all(
        1_000 < range_ids.count(range_id) < 3_000 for range_id in range(n_ranges)
    )
    assert rows_of(with_id_range(ids.repartition(3), 2_000)[0])[1:] == rows


def test_union_find_on_chain_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1040), 40)
    edges = [(n, n + 1) for n in range(60)] + list(zip(shuffled, shuffled[1:]))
    edges += [(900, n) for n in range(500, 900)] + [(77, 77), (1, 0)]
    roots = find_connected_components(make_df(spark, "a bigint, b bigint", edges))
    expected = dict.fromkeys(range(1, 61), 0) | dict.fromkeys(range(501, 901), 500)
    assert dict(rows_of(roots)) == expected | dict.fromkeys(range(1001, 1040), 1000)

    merged = add_edges(roots, make_df(spark, "a bigint, b bigint", [(1020, 30)]))
    assert dict(rows_of(merged)) == expected | dict.fromkeys(range(1000, 1040), 0)
