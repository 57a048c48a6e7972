"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import make_arrow_table, rows_of
from tests.llm.corpora import make_documents_df, random_text
from wardflow.llm.corpus import SCHEMAS, checkpoint_to_scratch


def write_corpus(directory, **tables) -> str:
    for name in ("documents", "labels"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_each_stage_removes_only_targeted_documents(spark, tokenizer, tmp_path):
    rng = random.Random(0)
    clean = {n: random_text(rng, 200) for n in range(40)} | {
        40: random_text(rng, 20_000)
    }
    # Deliberately corrupted texts, plus null and empty texts.
    low_quality = {
        n: random_text(rng, 50).replace(" ", "### ") for n in range(100, 110)
    } | {110: None, 111: ""}
    duplicates = {200: clean[1], 201: clean[1]}
    near_duplicates = {300: f"{clean[40]} end"}
    texts = clean | low_quality | duplicates | near_duplicates
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 105)]
    data_dir = write_corpus(tmp_path, labels=labels)

    docs_df = make_documents_df(
        spark, texts, {n: ["a", "b", None][n % 3] for n in texts}
    )
    expected_dtypes = docs_df.dtypes
    counts_by_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = checkpoint_to_scratch(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        counts_by_stage.append(
            Counter(
                n for n, text in rows_of(docs_df, "doc_id", "text") if text == texts[n]
            )
        )
    assert counts_by_stage[0] == Counter([*clean, *duplicates, *near_duplicates])
    assert counts_by_stage[1] == Counter([*clean, *near_duplicates])
    assert counts_by_stage[2] == Counter([*clean])
    assert (
        counts_by_stage[3].keys() <= clean.keys()
        and max(counts_by_stage[3].values()) == 2
    )

    segments_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir)
    assert dict(rows_of(segments_df.groupBy("doc_id").sum("length"))) == {
        n: count * (len(tokenizer.encode(clean[n])) + 1)
        for n, count in counts_by_stage[3].items()
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
