"""Update Glasgow Coma Scale (GCS) scores from late, partial and out-of-order examinations.

A score depends on the previous examination, which a streaming aggregation cannot access. The
score table therefore also stores the raw components, and each micro-batch recomputes the scores
of its incoming examinations and those adjacent to them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import time_bucket
from wardflow.operators import coma
from wardflow.sources.keyed_table import KeyedTable
from wardflow.streaming.feed import StreamingJob, get_result_table_path

_EXAM_VALUE_COLUMNS = (*coma.COMPONENTS, "endotrach_flag")
_STORED_COLUMNS = (*coma.SCORE_COLUMNS, *coma.COMPONENTS)


def _get_adjacent_examinations(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return all stored examinations that may directly precede, match or follow an incoming one."""
    chart_time = F.col("charttime")
    lookback = timedelta(seconds=coma.LOOKBACK)
    bounds_df = incoming_df.agg(
        (F.min(chart_time) - lookback).cast("string"),
        (F.max(chart_time) + lookback).cast("string"),
    )
    start_time, end_time = (
        F.lit(bound).cast("timestamp_ntz") for bound in bounds_df.first()
    )

    bucket = time_bucket(chart_time, coma.LOOKBACK)
    join_keys_df = incoming_df.select(
        "icustay_id", F.explode(F.array(bucket - 1, bucket, bucket + 1))
    )
    return stored_df.filter(
        chart_time.between(start_time, end_time) | chart_time.isNull()
    ).join(
        join_keys_df.toDF("stay", "period").distinct(),
        F.col("icustay_id").eqNullSafe(F.col("stay"))
        & bucket.eqNullSafe(F.col("period")),
        "left_semi",
    )


def compute_revised_scores(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute scores for each incoming examination and the next one in the same ICU stay."""
    merged_df = (
        _get_adjacent_examinations(stored_df, incoming_df)
        .select(*incoming_df.columns, F.lit(False).alias("is_new"))
        .union(incoming_df.withColumn("is_new", F.lit(True)))
        .groupBy(*coma.EXAMINATION_KEY)
        .agg(*(F.max(name).alias(name) for name in (*_EXAM_VALUE_COLUMNS, "is_new")))
    )
    return (
        coma.with_gcs_scores(merged_df)
        .filter("is_new OR previous.is_new")
        .select(*_STORED_COLUMNS)
    )


def build_gcs_score_stream(chartevents: DataFrame, folder: str) -> StreamingJob:
    """Build a job that upserts one GCS score per ICU stay and chart time.

    The table's files are sorted by time, so a batch reads only the row groups in its time range.
    """
    schema = (
        coma.with_gcs_scores(coma.build_examinations(chartevents))
        .select(*_STORED_COLUMNS)
        .schema
    )
    table = KeyedTable(
        chartevents.sparkSession,
        get_result_table_path(folder),
        schema,
        coma.EXAMINATION_KEY,
        sort_by="charttime",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = coma.build_examinations(batch_df).persist()
        try:
            table.upsert(
                compute_revised_scores(table.read(before=batch_id), incoming_df),
                batch_id,
            )
        finally:
            incoming_df.unpersist()

    writer = chartevents.writeStream.foreachBatch(upsert_batch)
    return StreamingJob(
        table.spark, writer, folder, lambda: table.read().select(*coma.SCORE_COLUMNS)
    )
