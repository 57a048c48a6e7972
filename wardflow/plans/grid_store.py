"""A persisted grid that supports incremental updates for late-arriving chart events."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import coma, grid, revisions, series
from wardflow.operators.grid import GRID_KEY, GridSpec
from wardflow.plans.study_data import StudyData
from wardflow.presets import CHART_ITEMS
from wardflow.sources import files
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.workspace import materialize, store


class GridStore:
    """Stores a grid and the imputation means used to build it in one folder.

    The means stay fixed between rebuilds. Otherwise every late event would change the imputed
    values of all subjects missing that feature.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: GridSpec = GridSpec()):
        self._spark = spark
        self._spec = spec
        self._means_path = f"{folder}/means"
        self._rebuild_note = f"{folder}/rebuilt_as_version"
        self._table = KeyedTable(spark, f"{folder}/grid", spec.schema, GRID_KEY)

    def read(self) -> DataFrame:
        """Return the current grid."""
        return self._table.read()

    def rebuild(self, data: StudyData, means: DataFrame) -> None:
        """Overwrite the stored means and the full grid."""
        stored_means = store(means, self._means_path)
        version = self._table.next_version()
        self._table.replace(
            grid.fill_grid(data.cells, data.anchors, stored_means, self._spec)
        )
        files.write_text_file(self._spark, self._rebuild_note, str(version))

    def refresh(self, data: StudyData, late_events: DataFrame) -> DataFrame:
        """Recompute subjects affected by late chart events; return the grid with a `revised` flag.

        `data` must already include the late events. Affected subjects are fully recomputed from it
        and upserted, so the refresh is idempotent and safe to retry after an interruption.
        `revised` is relative to the last rebuild, so it is also stable across reruns.
        """
        rebuild_version = files.read_text_file(self._spark, self._rebuild_note)
        if rebuild_version is None:
            raise RuntimeError(
                "The grid store must be built before it can be refreshed"
            )
        items = data.settings.item_map(CHART_ITEMS)
        tagged_events = materialize(
            coma.select_chart_and_gcs_events(late_events, items), "late-rows"
        )
        affected_subjects = revisions.find_affected_subjects(
            tagged_events, data.cohort_stays, data.anchors, self._spec
        )
        affected_stays = materialize(
            series.of_subjects(data.cohort_stays, affected_subjects), "touched-stays"
        )
        affected_data = data.restricted_to(affected_stays)
        means = self._spark.read.parquet(self._means_path)

        baseline_grid = self._table.read(before=int(rebuild_version) + 1)
        self._table.upsert(
            grid.fill_grid(
                affected_data.cells, affected_data.anchors, means, self._spec
            )
        )
        return revisions.with_revised_flag(self.read(), baseline_grid, self._spec)
