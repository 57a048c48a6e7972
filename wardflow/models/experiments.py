"""End-to-end experiments: split, fit, save, reload, predict and report.

Each experiment writes `model`, `predictions` and `reports` to its output directory. If the training
set is missing either class, the model is an empty table and the predictions are null.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.models import sequence
from wardflow.models.logistic import LogisticModel, fit_logistic
from wardflow.models.networks import Network
from wardflow.models.sequence import TrainingConfig
from wardflow.operators import datasets, metrics, roc
from wardflow.operators.joins import reindex_report
from wardflow.operators.trainer_log import with_decision, with_predictions
from wardflow.session import run_concurrently, spread
from wardflow.sources.extracts import write_csv
from wardflow.sources.tensors import Tensors, load_tensors, save_tensors
from wardflow.sources.workspace import materialize, store

SUBJECT_COLUMNS = ("subject_id", "split", "label")


def _with_null_predictions(df: DataFrame) -> DataFrame:
    return with_decision(df.withColumn("margin", F.lit(None).cast("double")))


def _filter_scored_test_rows(predictions: DataFrame) -> DataFrame:
    return predictions.filter("split = 'test' AND score IS NOT NULL")


def _write_reports(output_dir: str, **reports: DataFrame) -> None:
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(write_csv, reports[name], f"{output_dir}/reports/{name}")
            for name in reports
        ],
    )


def apply_logistic(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add `margin`, `score` and `prediction`, all null if there is no model."""
    if model is None:
        return _with_null_predictions(df)
    return with_decision(df.withColumn("margin", model.margin()))


def fit_and_save_logistic(
    train_df: DataFrame, features: Sequence[str], output_dir: str
) -> LogisticModel | None:
    """Fit and save a model, then return the copy reloaded from storage."""
    model = fit_logistic(train_df, features)
    tensor_table = save_tensors(
        train_df.sparkSession, model.tensors() if model else {}, f"{output_dir}/model"
    )
    return LogisticModel.load(tensor_table, features) if model else None


def run_logistic_experiment(
    snapshot: DataFrame, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Fit on a random 70 percent of labelled rows and return predictions for both splits."""
    snapshot = materialize(snapshot, "snapshot")
    examples = snapshot.join(
        materialize(datasets.holdout_split(snapshot), "splits"), "subject_id"
    )
    model = fit_and_save_logistic(
        examples.filter("split = 'train'"), features, output_dir
    )
    scored = apply_logistic(examples, model).select(
        *SUBJECT_COLUMNS, "score", "prediction"
    )
    predictions = store(scored, f"{output_dir}/predictions")

    counts = materialize(
        metrics.compute_confusion_counts(_filter_scored_test_rows(predictions), []),
        "confusion",
    )
    _write_reports(
        output_dir,
        class_balance=datasets.compute_class_balance(predictions),
        test_metrics=metrics.with_binary_metrics(counts),
        test_classes=metrics.classification_report(counts, []),
    )
    return predictions


def _compute_learning_curve(
    examples: DataFrame, network: Network, epoch_weights: list[Tensors]
) -> DataFrame:
    logits = sequence.predict_logits(
        examples.filter("split != 'test'"), network, *epoch_weights
    )
    return metrics.compute_loss_and_accuracy(
        with_predictions(logits), ["epoch", "split"]
    )


def _predict_with_best_epoch(
    examples: DataFrame, network: Network, output_dir: str, config: TrainingConfig
) -> DataFrame:
    spark = examples.sparkSession
    epoch_weights = sequence.train(network, examples.filter("split = 'train'"), config)
    curve = store(
        _compute_learning_curve(examples, network, epoch_weights),
        f"{output_dir}/learning_curve",
    )
    if not epoch_weights:
        save_tensors(spark, {}, f"{output_dir}/model")
        return _with_null_predictions(examples).withColumn(
            "best_epoch", F.lit(None).cast("int")
        )

    best_row = metrics.select_best_epochs(curve, []).first()
    best_epoch = best_row.epoch if best_row else 0
    tensor_table = save_tensors(spark, epoch_weights[best_epoch], f"{output_dir}/model")
    logits = sequence.predict_logits(
        examples, network, load_tensors(tensor_table, network.shapes)
    )
    return with_predictions(logits).withColumn("best_epoch", F.lit(best_epoch))


def run_sequence_experiment(
    grid: DataFrame,
    patients: DataFrame,
    network: Network,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the first 60 percent of a grid's subjects and return predictions for all splits.

    The next 20 percent are the validation set used to select the best epoch, and the last 20
    percent are the test set used for the reports. Also writes `learning_curve` to `output_dir`.
    """
    labelled = datasets.with_label(datasets.build_network_inputs(grid), patients)
    sequences = materialize(labelled, "sequences")
    splits = materialize(datasets.ordered_split(sequences).drop("position"), "splits")
    examples = spread(sequences, "subject_id").join(splits, "subject_id")
    scored = _predict_with_best_epoch(examples, network, output_dir, config)
    columns = (*SUBJECT_COLUMNS, "best_epoch", "score", "prediction")
    predictions = store(scored.select(*columns), f"{output_dir}/predictions")

    test_df = _filter_scored_test_rows(predictions)
    counts = metrics.compute_confusion_counts(test_df, [])
    thresholds = roc.count_by_threshold(test_df, [], "score")
    _write_reports(
        output_dir,
        test_metrics=metrics.with_binary_metrics(counts),
        test_confusion=metrics.normalize_confusion_counts(counts, []),
        test_roc_curve=roc.compute_roc_curve(thresholds, []),
        test_roc_auc=roc.compute_auc(thresholds, []),
    )
    return predictions


def compare_models(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `model` with its split sizes and test metrics."""
    model_dfs = [
        df.select(F.lit(model).alias("model"), *SUBJECT_COLUMNS, "score", "prediction")
        for model, df in predictions.items()
    ]
    all_predictions = reduce(DataFrame.union, model_dfs)
    split_sizes = all_predictions.groupBy("model").agg(
        F.count("*").alias("n_subjects"),
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(split = 'train') AS n_train"),
        F.expr("count_if(split = 'test') AS n_test"),
    )
    test_df = _filter_scored_test_rows(all_predictions)
    test_metrics = metrics.with_binary_metrics(
        metrics.compute_confusion_counts(test_df, ["model"])
    )
    auc_scores = roc.compute_auc(
        roc.count_by_threshold(test_df, ["model"], "score"), ["model"]
    )
    return (
        reindex_report(split_sizes, "model", predictions)
        .fillna(0)
        .join(
            test_metrics.select("model", "tp", "tn", "fp", "fn", "accuracy"),
            "model",
            "left",
        )
        .join(auc_scores.selectExpr("model", "auc AS roc_auc"), "model", "left")
    )
