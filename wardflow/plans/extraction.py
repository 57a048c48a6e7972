"""Jobs that extract clinical tables to CSV directories with headers. Reruns overwrite output."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import admissions, coma, comorbidity, series
from wardflow.operators.cohort import format_patients_for_export, select_cohort
from wardflow.operators.joins import reindex_report
from wardflow.presets import CHART_ITEMS, COMORBIDITIES, LAB_ITEMS, OUTPUT_ITEMS
from wardflow.session import run_concurrently
from wardflow.settings import StudySettings
from wardflow.sources.deliveries import open_delivery
from wardflow.sources.extracts import EXTRACT_SCHEMAS, read_extract, write_extracts
from wardflow.sources.tables import TableLoader, parquet_tables
from wardflow.sources.workspace import (
    materialize,
    resolve_output_folder,
    delete_scratch_tables,
)

SOURCE_TABLES = (
    "patients",
    "icustays",
    "admissions",
    "services",
    "diagnoses_icd",
    "chartevents",
    "labevents",
    "outputevents",
)


def _count_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct subjects in each written extract. For GCS, count distinct stays."""
    id_dfs = [
        read_extract(spark, folder, name).selectExpr(
            f"'{name}' AS extract_name",
            f"{'icustay_id' if name == 'gcs' else 'subject_id'} AS id",
        )
        for name in EXTRACT_SCHEMAS
    ]
    counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("extract_name")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_subjects"))
    )
    return reindex_report(counts, "extract_name", EXTRACT_SCHEMAS).fillna(0)


class ExtractWriter:
    """Writes extracts of the source tables to a single output directory.

    Each extract type has a method that returns the rows it wrote. The jobs below run one or all
    of these methods and document the contents of each extract.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: TableLoader,
        folder: str,
        single_file: bool = False,
        settings: StudySettings = StudySettings(),
    ):
        self._spark = spark
        self._table = table
        self._folder = folder
        self._single_file = single_file
        self._settings = settings

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        write_extracts({name: df}, self._folder, self._single_file)
        return df

    def _write_and_reopen(self, name: str, df: DataFrame) -> DataFrame:
        """Write an extract and read it back. Use when reading is cheaper than recomputing."""
        self._write(name, df)
        return read_extract(self._spark, self._folder, name)

    def _write_apart(
        self, df: DataFrame, partition_col: str, extract_names: Iterable[str]
    ) -> DataFrame:
        """Write one extract per value of `partition_col` listed in `extract_names`.

        The source is scanned once into a scratch table, and each extract reads its own partition.
        """
        partitioned_df = materialize(
            df, partition_col, partition_by=partition_col
        ).select(df.columns)
        self._write_parts(partitioned_df, partition_col, extract_names)
        return partitioned_df

    def _write_parts(
        self,
        partitioned_df: DataFrame,
        partition_col: str,
        extract_names: Iterable[str],
    ) -> None:
        extracts = {
            name: partitioned_df.filter(F.col(partition_col) == name)
            for name in extract_names
        }
        write_extracts(extracts, self._folder, self._single_file)

    def _write_chart(self) -> None:
        """Write the bedside series and GCS scores from a single scan of `chartevents`."""
        items = self._settings.item_map(CHART_ITEMS)
        chart_events = materialize(
            coma.select_chart_and_gcs_events(self._table("chartevents"), items),
            "chart",
            "feature",
        )
        gcs_scores = coma.coma_scores(chart_events.filter("feature = 'gcs'"))
        write_steps = [
            partial(self._write, "gcs", gcs_scores),
            partial(self._write_parts, chart_events, "feature", items),
        ]
        run_concurrently(self._spark, write_steps)
        delete_scratch_tables(chart_events)

    def patients(self) -> DataFrame:
        return self._write(
            "patients", format_patients_for_export(self._table("patients"))
        )

    def cohort(self) -> DataFrame:
        stays = select_cohort(
            *map(self._table, ("icustays", "patients")), self._settings.rules
        )
        return self._write_and_reopen("icustays", stays)

    def chart_series(self) -> DataFrame:
        items = self._settings.item_map(CHART_ITEMS)
        entries = series.extract_chart_entries(self._table("chartevents"), items)
        return self._write_apart(entries, "feature", items)

    def lab_series(self) -> DataFrame:
        items = self._settings.item_map(LAB_ITEMS)
        entries = series.extract_lab_entries(self._table("labevents"), items)
        return self._write_apart(entries, "feature", items)

    def urine(self) -> DataFrame:
        items = self._settings.item_map(OUTPUT_ITEMS)
        entries = series.extract_output_entries(self._table("outputevents"), items)
        return self._write("urine", entries.drop("feature"))

    def coma_scores(self) -> DataFrame:
        return self._write_and_reopen(
            "gcs", coma.coma_scores(self._table("chartevents"))
        )

    def comorbidities(self) -> DataFrame:
        diagnoses = self._table("diagnoses_icd")
        comorbidity_df = comorbidity.build_comorbidity_lists(
            diagnoses, pad=self._settings.pad_codes
        )
        return self._write_apart(comorbidity_df, "comorbidity", COMORBIDITIES)

    def admission_classes(self) -> DataFrame:
        sources = map(self._table, ("icustays", "admissions", "services"))
        return self._write_and_reopen(
            "admission_type", admissions.classify_stays(*sources)
        )

    def write_all(self) -> None:
        """Write all extracts concurrently, starting with the largest.

        All sources are opened first, so a missing column fails the job before any output is
        overwritten.
        """
        run_concurrently(
            self._spark, [partial(self._table, name) for name in SOURCE_TABLES]
        )
        write_steps = [
            self._write_chart,
            self.lab_series,
            self.urine,
            self.comorbidities,
            self.admission_classes,
            self.cohort,
            self.patients,
        ]
        run_concurrently(self._spark, write_steps)

    def write_and_count_all(self) -> DataFrame:
        """Run `write_all`, then count the rows and subjects in the written files."""
        self.write_all()
        return _count_extracts(self._spark, self._folder)


def _create_extract_writer(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ExtractWriter:
    folder = resolve_output_folder(spark, output_dir, "extracts")
    return ExtractWriter(spark, parquet_tables(spark, data_dir), folder)


def delivered_tables(
    spark: SparkSession, delivery_dir: str, table_names: Mapping[str, str] | None = None
) -> TableLoader:
    """Return a loader for the eight source tables, parsed from a delivery of CSV files."""
    return open_delivery(spark, delivery_dir, table_names).typed_tables(SOURCE_TABLES)


def extract_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write all 19 extracts and return the row and subject counts for each.

    `single_file` writes each extract as one file, for tools that cannot read a directory. Each
    file is then written by a single task, so leave it disabled for large datasets.
    """
    table_loader = parquet_tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "extracts")
    return ExtractWriter(
        spark, table_loader, folder, single_file, settings
    ).write_and_count_all()


def extract_all_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    settings: StudySettings = StudySettings(),
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write all 19 extracts from delivered CSV files, dropping malformed lines.

    `data_dir` contains either the files or a `csv_lines` table of their lines. `table_names` maps
    files to tables when the table cannot be inferred, e.g. `{"export_7.csv": "patients"}`.
    """
    table_loader = delivered_tables(spark, data_dir, table_names)
    folder = resolve_output_folder(spark, output_dir, "extracts")
    return ExtractWriter(
        spark, table_loader, folder, single_file, settings
    ).write_and_count_all()


def patients_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export patients with their mortality label, replacing nulls with empty strings."""
    return _create_extract_writer(spark, data_dir, output_dir).patients()


def cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the study cohort: adults whose first ICU stay lasted at least two days."""
    return _create_extract_writer(spark, data_dir, output_dir).cohort()


def chart_series_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export heart rate, blood pressure, temperature and FiO2 exactly as charted."""
    return _create_extract_writer(spark, data_dir, output_dir).chart_series()


def lab_series_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the seven laboratory series exactly as reported."""
    return _create_extract_writer(spark, data_dir, output_dir).lab_series()


def urine_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export urine outputs exactly as charted, without aggregation."""
    return _create_extract_writer(spark, data_dir, output_dir).urine()


def gcs_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the Glasgow Coma Scale (GCS) time series for every stay, ordered by stay and time."""
    return _create_extract_writer(spark, data_dir, output_dir).coma_scores()


def comorbidity_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the subjects with AIDS, blood cancer and metastatic cancer as three lists."""
    return _create_extract_writer(spark, data_dir, output_dir).comorbidities()


def admission_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each stay's admission class: medical, scheduled surgical or unscheduled surgical."""
    return _create_extract_writer(spark, data_dir, output_dir).admission_classes()
