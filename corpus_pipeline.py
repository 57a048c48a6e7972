"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage except the last preserves its input columns. Those stages drop rows with a null
`doc_id` and treat rows with the same `doc_id` as a single document. Null text is treated as an
empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import jobs
from wardflow.llm.corpus import read_corpus_table, checkpoint_to_scratch
from wardflow.sources.workspace import delete_scratch_tables

PIPELINE_STAGES = [
    ("quality_classifier", jobs.drop_low_quality),
    ("exact_dedup", jobs.drop_exact_duplicates),
    ("simhash_near_dedup", jobs.drop_near_duplicates),
    ("source_mixing", jobs.mix_sources),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage_input = docs
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
        delete_scratch_tables(stage_input)
    return docs
