"""Ingestion of CSV deliveries, where each file has its own header and any line may be malformed.

A delivery is represented as a table of lines (`path`, `line_no`, `line`), so files of any size can
be processed in parallel. Multiline records are not supported.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from wardflow.functions.csv_text import parse_as, split_fields, table_name, unquote
from wardflow.sources import files
from wardflow.sources.tables import SCHEMAS, TableLoader, read_table, table_path
from wardflow.sources.workspace import materialize

_MAX_VIEW_COLUMNS = 100_000


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the lines of all files in a directory, numbered from 1 within each file.

    Large files are read in blocks, and cumulative line counts give each block's line offset.
    The lines are materialized first because Spark may split the files differently on a second
    scan if the number of executors has changed.
    """
    raw_lines = spark.read.text(input_dir, recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    lines = materialize(raw_lines, "lines")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("path", "block")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            "path", "block", (cumulative_lines - F.col("last_serial")).alias("offset")
        )
    )
    return lines.join(
        materialize(block_offsets, "blocks"), ["path", "block"]
    ).selectExpr("path", "serial + offset AS line_no", "line")


def _get_raw_field(name: Column) -> Column:
    """Look up a raw field by header name, returning null if the file has no such column."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _parse_fields(names: Sequence[str], data_type: DataType) -> Column:
    unquoted_values = F.transform(
        F.transform(F.lit(list(names)), _get_raw_field), unquote
    )
    return F.transform(unquoted_values, lambda value: parse_as(value, data_type))


def _select_typed_columns(
    records: DataFrame, columns: Sequence[StructField], keep: Sequence[str]
) -> DataFrame:
    """Select `columns` by header name and parse them, passing the `keep` columns through.

    Columns of the same type are parsed in one loop. One expression per column would generate a
    method too large for the JVM to optimise, which runs four times slower.
    """
    names_by_type = defaultdict(list)
    for column in columns:
        names_by_type[column.dataType].append(column.name)
    arrays = (
        _parse_fields(names_by_type[dtype], dtype).alias(dtype.typeName())
        for dtype in names_by_type
    )
    column_exprs = (
        f"{dtype.typeName()}[{index}] AS {name}"
        for dtype in names_by_type
        for index, name in enumerate(names_by_type[dtype])
    )
    return records.select(*keep, *arrays).selectExpr(*keep, *column_exprs)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class Delivery:
    """A set of CSV files, each mapped to a table by its file name suffix.

    A line is well formed if it has as many fields as its file's header. Empty lines are ignored.
    `table_names` overrides the mapping, matching on file name or trailing path components.
    """

    def __init__(self, lines: DataFrame, table_names: Mapping[str, str] | None = None):
        self._lines = lines
        path = F.concat(F.lit("/"), "path")
        most_specific_first = sorted(
            (table_names or {}).items(), key=lambda item: -len(item[0])
        )
        override_exprs = (
            F.when(path.endswith("/" + path_suffix.lstrip("/")), table.lower())
            for path_suffix, table in most_specific_first
        )
        self._table_name = F.coalesce(*override_exprs, table_name(F.col("path")))

    @cached_property
    def _headers(self) -> DataFrame:
        names = F.transform(
            split_fields(F.col("line")), lambda field: F.lower(unquote(field))
        )
        headers = self._lines.filter("line_no = 1 AND line != ''").select(
            "path", self._table_name.alias("table_name"), names.alias("header")
        )
        return materialize(headers, "headers")

    @cached_property
    def _split_lines(self) -> DataFrame:
        # Lines compress well, so a table with few partitions can still be expensive to parse.
        n_cores = self._lines.sparkSession.sparkContext.defaultParallelism
        lines = self._lines
        if lines.rdd.getNumPartitions() < n_cores:
            lines = lines.repartition(n_cores, "path", "line_no")
        # Produce `fields` with explode so Spark does not inline the split into every filter on it.
        return (
            lines.join(self._headers, "path", "left")
            .withColumn("table_name", F.coalesce("table_name", self._table_name))
            .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
            .selectExpr(
                "*",
                "line_no != 1 AND line != '' AS is_record",
                "size(fields) <=> size(header) AS well_formed",
            )
        )

    def _records(self, *tables: str) -> DataFrame:
        return self._split_lines.filter(
            F.col("is_record") & F.col("table_name").isin(*tables)
        )

    def summary(self) -> DataFrame:
        """Count the files, well-formed records and malformed records per table."""
        return self._split_lines.groupBy("table_name").agg(
            F.count_distinct("path").alias("n_files"),
            F.expr("count_if(is_record AND well_formed) AS n_rows"),
            F.expr("count_if(is_record AND NOT well_formed) AS n_malformed"),
        )

    def register_views(self) -> list[str]:
        """Register a temporary view per table and return the sorted view names.

        Each view has the union of its files' header columns, as strings. Raises `ValueError` if
        the total column count across all tables exceeds `_MAX_VIEW_COLUMNS`.
        """
        catalog_df = (
            self._headers.select(
                "table_name", F.posexplode("header").alias("place", "column")
            )
            .filter(F.isnotnull("column"))
            .groupBy("table_name", "column")
            .agg(F.min("place").alias("place"))
        )
        entries = catalog_df.take(_MAX_VIEW_COLUMNS + 1)
        if len(entries) > _MAX_VIEW_COLUMNS:
            raise ValueError(
                f"The delivery's tables have over {_MAX_VIEW_COLUMNS} columns in all"
            )
        columns_by_table = defaultdict(list)
        for entry in sorted(entries, key=lambda row: (row.place, row.column)):
            columns_by_table[entry.table_name].append(entry.column)

        records = self._split_lines.filter("is_record AND well_formed")
        all_columns = set().union(*columns_by_table.values())
        exprs = {
            name: unquote(_get_raw_field(F.lit(name))).alias(name)
            for name in all_columns
        }
        for table, names in columns_by_table.items():
            view = records.filter(F.col("table_name") == table).select(
                *map(exprs.get, names)
            )
            view.createOrReplaceTempView(_quote_identifier(table))
        return sorted(columns_by_table)

    def typed_tables(self, tables: Sequence[str]) -> TableLoader:
        """Return a loader for the tables' well-formed records, parsed to their declared schemas.

        All files are parsed in one pass into a scratch table partitioned by table name.
        Empty and unparseable fields become null.
        """
        schemas = {name: StructType.fromDDL(SCHEMAS[name]) for name in tables}
        columns = {
            column.name: column for schema in schemas.values() for column in schema
        }
        records = self._records(*tables).filter("well_formed")
        typed_df = _select_typed_columns(
            records, list(columns.values()), keep=["table_name"]
        )
        staged_df = materialize(typed_df, "typed-tables", partition_by="table_name")
        return lambda name: staged_df.filter(F.col("table_name") == name).select(
            schemas[name].names
        )

    def load(
        self, table: str, required_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split a table's lines into valid typed rows and quarantined lines with a `reason`.

        A line is quarantined if it is malformed or a required value is missing or unparseable.
        """
        schema = StructType.fromDDL(SCHEMAS[table])
        reason = F.coalesce(
            F.when(F.isnull("header"), "file has no header"),
            F.when(~F.col("well_formed"), "wrong number of fields"),
            *(
                F.when(F.isnull(name), f"no readable {name}")
                for name in required_columns
            ),
        )
        keep = ["path", "line_no", "line", "header", "well_formed"]
        parsed_df = _select_typed_columns(
            self._records(table), schema.fields, keep
        ).withColumn("reason", reason)
        valid_df = parsed_df.filter("reason IS NULL")
        quarantine_df = parsed_df.filter("reason IS NOT NULL")
        return (
            valid_df.select("path", "line_no", *schema.names),
            quarantine_df.selectExpr("path", "line_no", "line AS text", "reason"),
        )


def open_delivery(
    spark: SparkSession, input_dir: str, table_names: Mapping[str, str] | None = None
) -> Delivery:
    """Open a delivery from a directory's `csv_lines` table, falling back to its raw files."""
    if files.exists(spark, table_path(input_dir, "csv_lines")):
        return Delivery(read_table(spark, input_dir, "csv_lines"), table_names)
    return Delivery(read_lines(spark, input_dir), table_names)
