"""Training and scoring jobs for the mortality models.

Training jobs save a `model` table in their output folder. Scoring jobs read that table from
`model_dir`, which defaults to the `model_weights` source table.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.models import experiments
from wardflow.models.logistic import COEFFICIENT_SCHEMA, LogisticModel, fit_logistic
from wardflow.models.networks import FEED_FORWARD, RECURRENT, Network
from wardflow.models.sequence import TrainingConfig, predict_logits
from wardflow.operators import datasets, roc, series
from wardflow.operators.grid import fill_grid
from wardflow.operators.static import STATIC_INPUTS
from wardflow.operators.trainer_log import with_predictions
from wardflow.plans.extraction import delivered_tables
from wardflow.plans.study_data import StudyData, open_study
from wardflow.presets import FEATURES
from wardflow.session import spread
from wardflow.settings import StudySettings
from wardflow.sources.tables import SCHEMAS, read_validated_parquet, table_path
from wardflow.sources.tensors import load_tensors
from wardflow.sources.workspace import materialize, resolve_output_folder, store

_SCORE_COLUMNS = ("subject_id", "label", "score", "prediction")


def _read_model_weights(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    path = model_dir or table_path(data_dir, "model_weights")
    return read_validated_parquet(spark, path, SCHEMAS["model_weights"])


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid_dir: str | None = None,
) -> DataFrame:
    """Fit the logistic baseline on the last grid step of a random 70% split and score all subjects.

    If `grid_dir` is set, the grid is read from there and only the labels come from `data_dir`.
    """
    data = open_study(spark, data_dir)
    if grid_dir:
        grid = read_validated_parquet(spark, grid_dir, data.spec.schema)
        snapshot = data.labelled(datasets.get_last_step_features(grid))
    else:
        snapshot = data.snapshot
    folder = resolve_output_folder(spark, output_dir, "logistic")
    return experiments.run_logistic_experiment(snapshot, FEATURES, folder)


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model on the training split, save it and return its coefficients."""
    data = open_study(spark, data_dir)
    examples = data.snapshot.join(data.splits, "subject_id")
    train = materialize(examples.filter("split = 'train'"), "examples")
    folder = resolve_output_folder(spark, output_dir, "logistic")
    model = experiments.fit_and_save_logistic(train, FEATURES, folder)
    return (
        model.describe(train)
        if model
        else spark.createDataFrame([], COEFFICIENT_SCHEMA)
    )


def logistic_with_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a logistic model with added age, admission class and comorbidity features."""
    data = open_study(spark, data_dir)
    inputs = data.snapshot.join(data.subject_features, "subject_id")
    examples = materialize(inputs.join(data.splits, "subject_id"), "examples")
    model = fit_logistic(
        examples.filter("split = 'train'"), (*FEATURES, *STATIC_INPUTS)
    )
    scored = experiments.apply_logistic(examples, model)
    return scored.select(*experiments.SUBJECT_COLUMNS, "score", "prediction")


def logistic_predict(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every cohort subject with a saved logistic model."""
    model = LogisticModel.load(
        _read_model_weights(spark, data_dir, model_dir), FEATURES
    )
    snapshot = open_study(spark, data_dir).snapshot
    return experiments.apply_logistic(snapshot, model).select(*_SCORE_COLUMNS)


def hourly_risk_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate a saved logistic model at each step to measure how early it predicts mortality."""
    model = LogisticModel.load(
        _read_model_weights(spark, data_dir, model_dir), FEATURES
    )
    data = open_study(spark, data_dir)
    scored = experiments.apply_logistic(data.labelled(data.grid), model)
    threshold_counts = roc.count_by_threshold(scored, ["step"], "margin")
    return (
        roc.compute_auc(threshold_counts, ["step"])
        .join(roc.compute_operating_point(threshold_counts, ["step"], cut=0.0), "step")
        .select("step", "n_positive", "n_negative", "n_flagged", "accuracy", "auc")
    )


def sequence_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every cohort subject with a saved three-layer recurrent network."""
    weights = load_tensors(
        _read_model_weights(spark, data_dir, model_dir), RECURRENT.shapes
    )
    data = open_study(spark, data_dir)
    sequences = materialize(
        data.labelled(datasets.build_sequences(data.grid)), "sequences"
    )
    logits = predict_logits(spread(sequences, "subject_id"), RECURRENT, weights)
    return with_predictions(logits).select(*_SCORE_COLUMNS)


def score_new_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    means_dir: str | None = None,
    logistic_dir: str | None = None,
    network_dir: str | None = None,
    feed_forward: bool = False,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Score a CSV delivery's cohort with both models of a completed study and write `scores`.

    Labels are not required, and no means or models are fitted on the delivery. `means_dir`,
    `logistic_dir` and `network_dir` point to the study's `means` and two `model` tables. Set
    `feed_forward` if its network is feed-forward rather than recurrent. By default the models are
    read from `model_weights` in `data_dir`, and the means are computed from its event tables.
    """
    network = FEED_FORWARD if feed_forward else RECURRENT
    logistic_model = LogisticModel.load(
        _read_model_weights(spark, data_dir, logistic_dir), FEATURES
    )
    weights = load_tensors(
        _read_model_weights(spark, data_dir, network_dir), network.shapes
    )
    folder = resolve_output_folder(spark, output_dir, "new-patients")
    if means_dir:
        means = read_validated_parquet(spark, means_dir, "feature string, mean double")
    else:
        study = open_study(spark, data_dir, settings=settings)
        means = store(series.feature_means(study.values), f"{folder}/means")

    new_data = StudyData(delivered_tables(spark, data_dir), settings=settings)
    matrices = datasets.build_sequences(
        fill_grid(new_data.cells, new_data.anchors, means)
    )
    sequences = materialize(matrices.join(new_data.anchors, "subject_id"), "sequences")
    last_step_columns = (
        f"seq[length - 1][{index}] AS {name}" for index, name in enumerate(FEATURES)
    )
    logistic_scores = experiments.apply_logistic(
        sequences.selectExpr("*", *last_step_columns), logistic_model
    )
    logits = predict_logits(spread(sequences, "subject_id"), network, weights)

    def format_scores(model_name: str, scored: DataFrame) -> DataFrame:
        columns = (
            f"'{model_name}' AS model",
            "anchor_time AS intime",
            "score",
            "prediction",
        )
        return scored.selectExpr("subject_id", *columns)

    scores = format_scores("logistic", logistic_scores).union(
        format_scores("sequence", with_predictions(logits))
    )
    return store(scores, f"{folder}/scores")


def _train_network(
    network: Network,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    grid_dir: str | None,
    shards: int,
) -> DataFrame:
    data = open_study(spark, data_dir)
    grid = (
        read_validated_parquet(spark, grid_dir, data.spec.schema)
        if grid_dir
        else data.grid
    )
    folder = resolve_output_folder(spark, output_dir, "network")
    training_config = TrainingConfig(shards=shards)
    return experiments.run_sequence_experiment(
        grid, data.patients, network, folder, training_config
    )


def sequence_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid_dir: str | None = None,
    shards: int = TrainingConfig.shards,
) -> DataFrame:
    """Train a small feed-forward network on whole matrices, keep its best epoch, score everybody.

    With `grid_dir` the job reads that stored grid, and only the labels from `data_dir`.
    `shards` is the number of tasks that train side by side.
    """
    return _train_network(FEED_FORWARD, spark, data_dir, output_dir, grid_dir, shards)


def gru_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid_dir: str | None = None,
    shards: int = TrainingConfig.shards,
) -> DataFrame:
    """Train the three-layer GRU network and score all subjects with its best epoch.

    Splits, reports and options match `sequence_model_job`. The saved weights are compatible
    with `sequence_score`.
    """
    return _train_network(RECURRENT, spark, data_dir, output_dir, grid_dir, shards)
