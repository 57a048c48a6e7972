"""End-to-end study pipeline. Each stage reads the persisted output of its upstream stages."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.models import experiments
from wardflow.models.networks import FEED_FORWARD, RECURRENT
from wardflow.models.sequence import TrainingConfig
from wardflow.operators import datasets, series
from wardflow.plans.extraction import ExtractWriter, delivered_tables
from wardflow.plans.grids import extracts_to_grid
from wardflow.presets import FEATURES
from wardflow.settings import StudySettings
from wardflow.sources import files
from wardflow.sources.extracts import read_extract
from wardflow.sources.tables import TableLoader, parquet_tables
from wardflow.sources.workspace import resolve_output_folder, store

# Maps each stage to its upstream dependencies, in execution order.
STAGES = {
    "extracts": (),
    "grid": ("extracts",),
    "logistic": ("grid",),
    "sequence": ("grid",),
    "report": ("logistic", "sequence"),
}
_FINISHED = "finished"
_PENDING = "pending"


def _get_stage_and_dependents(stage: str) -> Iterator[str]:
    """Yield the stage and its transitive dependents, furthest downstream first."""
    for candidate, dependencies in STAGES.items():
        if stage in dependencies:
            yield from _get_stage_and_dependents(candidate)
    yield stage


class Study:
    """Runs a study in a folder, with a subfolder and a status marker per stage.

    `open_tables` is called only if the extracts have to be written.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_tables: Callable[[], TableLoader],
        folder: str,
        recurrent: bool = False,
        settings: StudySettings = StudySettings(),
        schedule: TrainingConfig = TrainingConfig(),
    ):
        self._spark = spark
        self._open_tables = open_tables
        self._folder = folder
        self._network = RECURRENT if recurrent else FEED_FORWARD
        self._settings = settings
        self._schedule = schedule
        self._finished_note = f"{_FINISHED} with {settings.to_json()}"

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage is complete and up to date with its inputs and settings."""
        return (
            files.read_text_file(self._spark, self._path(f"status/{stage}"))
            == self._finished_note
        )

    def status(self) -> DataFrame:
        """Return one row per stage with its completion status."""
        rows = [(stage, self.is_finished(stage)) for stage in STAGES]
        return self._spark.createDataFrame(rows, "stage string, finished boolean")

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if already finished, and mark its downstream stages as pending."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        unfinished_deps = [dep for dep in STAGES[stage] if not self.is_finished(dep)]
        if unfinished_deps:
            raise RuntimeError(
                f"Stage {stage} needs {' and '.join(unfinished_deps)} to be finished"
            )
        for stale_stage in _get_stage_and_dependents(stage):
            files.write_text_file(
                self._spark, self._path(f"status/{stale_stage}"), _PENDING
            )
        stage_runners = {
            "extracts": self._write_extracts,
            "grid": self._build_grid,
            "logistic": self._fit_logistic,
            "sequence": self._fit_sequence,
            "report": self._write_report,
        }
        stage_runners[stage]()
        files.write_text_file(
            self._spark, self._path(f"status/{stage}"), self._finished_note
        )

    def run(self, stage: str | None = None) -> DataFrame:
        """Run unfinished stages and return the report, or run only `stage` and return the status."""
        if stage is not None:
            self.run_stage(stage)
            return self.status()
        for name in STAGES:
            if not self.is_finished(name):
                self.run_stage(name)
        return self._read("report")

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._path(name))

    def _write_extracts(self) -> None:
        folder = self._path("extracts")
        ExtractWriter(
            self._spark, self._open_tables(), folder, settings=self._settings
        ).write_all()

    def _build_grid(self) -> None:
        grid = extracts_to_grid(
            self._spark, self._path("extracts"), self._folder, self._settings
        )
        patients = read_extract(self._spark, self._path("extracts"), "patients")
        labels = store(datasets.get_valid_labels(patients), self._path("labels"))
        subjects = grid.filter("step = 0").select("subject_id")
        store(
            subjects.join(labels, "subject_id", "left_anti"), self._path("unlabelled")
        )

    def _labelled_grid(self) -> tuple[DataFrame, DataFrame]:
        labels = self._read("labels")
        return series.of_subjects(self._read("grid"), labels), labels

    def _fit_logistic(self) -> None:
        grid, labels = self._labelled_grid()
        snapshot = datasets.with_label(datasets.get_last_step_features(grid), labels)
        experiments.run_logistic_experiment(snapshot, FEATURES, self._path("logistic"))

    def _fit_sequence(self) -> None:
        experiments.run_sequence_experiment(
            *self._labelled_grid(),
            self._network,
            self._path("sequence"),
            self._schedule,
        )

    def _write_report(self) -> None:
        predictions = {
            model: self._read(f"{model}/predictions") for model in STAGES["report"]
        }
        report = experiments.compare_models(predictions)
        n_unlabelled = (
            F.lit(self._read("unlabelled").count()).cast("bigint").alias("n_unlabelled")
        )
        columns = report.columns.copy()
        columns.insert(columns.index("n_train"), n_unlabelled)
        store(report.select(columns), self._path("report"))


def mortality_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    recurrent: bool = False,
    settings: StudySettings = StudySettings(),
    shards: int = TrainingConfig.shards,
) -> DataFrame:
    """Run extraction, build the grid, train both models and return a model comparison report.

    Rerunning with the same `output_dir` and settings skips finished stages. If `stage` is set,
    only that stage runs and the status of all stages is returned. `recurrent` trains the GRU
    network instead of the much cheaper feed-forward one, and `shards` is the number of parallel
    training tasks.
    """
    open_tables = partial(parquet_tables, spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "study")
    study = Study(
        spark, open_tables, folder, recurrent, settings, TrainingConfig(shards=shards)
    )
    # Every subject has a label in the patients table, so the unlabelled count is not needed.
    return study.run(stage).drop("n_unlabelled")


def mortality_study_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    recurrent: bool = False,
    settings: StudySettings = StudySettings(),
    shards: int = TrainingConfig.shards,
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run `mortality_study` on a delivery of raw CSV files.

    Patient rows are deduplicated, and a subject is labelled deceased if any row records a death.
    Subjects without a valid label are written to the `unlabelled` table, counted in the report and
    excluded from both models. See `extract_all_from_csv` for `table_names`.
    """
    open_tables = partial(delivered_tables, spark, data_dir, table_names)
    folder = resolve_output_folder(spark, output_dir, "study")
    return Study(
        spark, open_tables, folder, recurrent, settings, TrainingConfig(shards=shards)
    ).run(stage)
