"""Model-ready datasets: labels, splits, sequences and batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.numbers import integer_divide
from wardflow.operators.ordering import with_rank, with_value_range
from wardflow.presets import FEATURES

BATCH_SIZE = 32
_HASH_CHUNK_BITS = 14


def with_label(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the mortality `label`, which indicates a recorded death at any time.

    Evaluating a missing label fails the job instead of silently dropping the subject.
    """
    labels = patients.selectExpr("subject_id", "expire_flag AS label")
    missing_label_error = F.raise_error(
        F.format_string("Subject %d has no label", "subject_id")
    )
    labelled = df.join(labels, "subject_id", "left")
    return labelled.withColumn("label", F.coalesce("label", missing_label_error))


def get_valid_labels(patients: DataFrame) -> DataFrame:
    """Return one row per subject with an `expire_flag` of 0 or 1, taking the max of duplicates."""
    labelled = patients.filter("subject_id IS NOT NULL AND expire_flag IN (0, 1)")
    return labelled.groupBy("subject_id").agg(F.max("expire_flag").alias("expire_flag"))


def compute_class_balance(labelled: DataFrame) -> DataFrame:
    """Return the count and proportion of subjects per label."""
    counts = labelled.groupBy("label").agg(F.count("*").alias("n_subjects"))
    total = counts.agg(F.sum("n_subjects")).scalar()
    return counts.withColumn("share", F.col("n_subjects") / total)


def count_trainable_rows(examples: DataFrame) -> int:
    """Return the number of labelled rows, or 0 if either class is missing (training needs both)."""
    n_rows, n_positive = examples.agg(
        F.count("*"), F.expr("count_if(label = 1)")
    ).first()
    return n_rows if 0 < n_positive < n_rows else 0


def assign_positions_by_id(subjects: DataFrame) -> DataFrame:
    """Return each subject's 0-based `position` in ID order and the total count as `group_size`."""
    bucketed = with_value_range(subjects.select("subject_id"), "subject_id")
    ranked = with_rank(bucketed, [], ["subject_id"], F.col("value_range"))
    return ranked.selectExpr("subject_id", "rank - 1 AS position", "group_size")


def ordered_split(
    subjects: DataFrame, train_percent: int = 60, validation_percent: int = 20
) -> DataFrame:
    """Split subjects in ID order into train, validation and test sets, rounding boundaries down."""
    position = F.col("position")
    n = F.col("group_size")
    split = (
        F.when(position < integer_divide(n * train_percent, 100), "train")
        .when(
            position < integer_divide(n * (train_percent + validation_percent), 100),
            "validation",
        )
        .otherwise("test")
    )
    return assign_positions_by_id(subjects).select(
        "subject_id", "position", split.alias("split")
    )


def holdout_split(
    subjects: DataFrame, test_percent: int = 30, seed: int = 0
) -> DataFrame:
    """Randomly split subjects into train and test sets, with an exact test size (rounded up).

    Subjects are ranked by a seeded hash of their ID, so the split is independent of input order
    and partitioning, and deterministic across task retries.
    """
    hashed = subjects.select(
        "subject_id", F.xxhash64(F.lit(seed), "subject_id").alias("lot")
    )
    ranked = with_rank(
        hashed, [], ["lot", "subject_id"], F.shiftright("lot", 64 - _HASH_CHUNK_BITS)
    )
    n_test = integer_divide(F.col("group_size") * test_percent + 99, 100)
    split = F.when(F.col("rank") <= n_test, "test").otherwise("train")
    return ranked.select("subject_id", split.alias("split"))


def get_last_step_features(
    grid: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the feature values at each subject's last grid step."""
    return grid.groupBy("subject_id").agg(
        *(F.expr(f"max_by({f}, step) AS {f}") for f in features)
    )


def build_sequences(grid: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Collect each subject's grid rows into a `seq` array ordered by step, with its `length`.

    Every subject has the same small number of steps, which bounds the output row size.
    """
    steps = F.sort_array(
        F.collect_list(F.struct("step", F.array(*features).alias("values")))
    )
    return grid.groupBy("subject_id").agg(
        steps["values"].alias("seq"), F.count("*").cast("int").alias("length")
    )


def build_network_inputs(
    grid: DataFrame, features: Sequence[str] = FEATURES, number_type: str = "double"
) -> DataFrame:
    """Build training sequences with features cast to `number_type` and nulls replaced by 0."""
    feature_exprs = (
        f"CAST(coalesce({f}, 0) AS {number_type}) AS {f}" for f in features
    )
    return build_sequences(
        grid.selectExpr("subject_id", "step", *feature_exprs), features
    )


def trim_to_observed(subject_sequences: DataFrame, cells: DataFrame) -> DataFrame:
    """Truncate each sequence at the subject's last observed step, as later steps only repeat it."""
    last_steps = cells.groupBy("subject_id").agg(F.max("step").alias("last_step"))
    return (
        subject_sequences.join(last_steps, "subject_id", "left")
        .withColumn("length", F.coalesce("last_step", F.lit(0)) + 1)
        .withColumn("seq", F.slice("seq", 1, F.col("length")))
        .drop("last_step")
    )


def build_padded_batches(
    labelled_sequences: DataFrame, positions: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch sequences by position, rank them longest first and zero-pad to the batch maximum."""
    batch_window = Window.partitionBy("batch_no").orderBy(
        F.desc("length"), "subject_id"
    )
    zero_row = F.array_repeat(F.lit(0).cast("float"), F.size(F.get("seq", 0)))
    padding = F.array_repeat(
        zero_row, F.first("length").over(batch_window) - F.col("length")
    )
    return (
        labelled_sequences.join(positions, "subject_id")
        .withColumn("batch_no", integer_divide(F.col("position"), batch_size))
        .select(
            "subject_id",
            "batch_no",
            (F.row_number().over(batch_window) - 1).alias("slot"),
            "length",
            "label",
            F.concat("seq", padding).alias("seq"),
        )
    )
