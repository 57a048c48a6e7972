"""Training log parsing. The log has two logits per run, epoch and subject, with some duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import is_finite, sigmoid

ROW_KEY = ("run_name", "epoch", "subject_id")
EVALUATION_KEY = ("run_name", "epoch", "split")


def _with_margin(model_outputs: DataFrame) -> DataFrame:
    logit_0 = F.get("logits", 0)
    logit_1 = F.get("logits", 1)
    is_valid = (F.size("logits") == 2) & is_finite(logit_0) & is_finite(logit_1)
    return model_outputs.withColumns(
        {
            "margin": F.when(is_valid, logit_1 - logit_0),
            "max_logit": F.when(is_valid, F.greatest(logit_0, logit_1)),
        }
    ).drop("logits")


def with_decision(df: DataFrame) -> DataFrame:
    """Derive `score` (the probability of class 1) and `prediction` from `margin`."""
    margin = F.col("margin")
    return df.withColumns(
        {"score": sigmoid(margin), "prediction": (margin > 0).cast("int")}
    )


def with_predictions(model_outputs: DataFrame) -> DataFrame:
    """Replace `logits` with `margin`, `max_logit`, `score` and `prediction`.

    All four are null unless there are exactly two finite logits. Equal logits predict class 0.
    """
    return with_decision(_with_margin(model_outputs))


def get_logged_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated log rows with the same columns as `with_predictions`."""
    return with_decision(_with_margin(log_df).distinct())


def get_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have a binary label and valid logits."""
    valid_df = _with_margin(log_df).filter("label IN (0, 1) AND margin IS NOT NULL")
    return with_decision(valid_df.distinct())


def detect_divergence(log_df: DataFrame) -> DataFrame:
    """Report each run's non-finite and incomplete row counts and first diverged training batch."""
    has_non_finite = F.coalesce(
        F.exists("logits", lambda logit: ~is_finite(logit)), F.lit(False)
    )
    is_complete = (F.size("logits") == 2) & F.forall(
        "logits", lambda logit: logit.isNotNull()
    )
    flagged_df = log_df.select(
        *ROW_KEY,
        "split",
        "batch_no",
        has_non_finite.alias("broken"),
        (~has_non_finite & ~is_complete.eqNullSafe(True)).alias("incomplete"),
    ).distinct()
    failed_batch = F.when(
        F.expr("broken AND split = 'train'"), F.struct("epoch", "batch_no")
    )
    return (
        flagged_df.groupBy("run_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("broken").alias("n_broken"),
            F.count_if("incomplete").alias("n_incomplete"),
            F.min(failed_batch).alias("first_failure"),
        )
        .selectExpr(
            "* EXCEPT (first_failure)",
            "first_failure IS NOT NULL AS diverged",
            "first_failure.epoch AS first_epoch",
            "first_failure.batch_no AS first_batch_no",
        )
    )
