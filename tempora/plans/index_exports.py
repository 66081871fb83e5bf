"""Jobs over search-index exports: mapping schemas, validation, typed scans, SQL.

The ``export_lines`` table holds the lines of an export's JSON Lines files
with their relative path (``exports/<index>/<day>/<file>.jsonl``);
``index_mappings`` holds one field mapping per index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tempora.session import computed_once, prepare, work_folder
from tempora.sinks.text import write_run
from tempora.sources import index_export as ix
from tempora.sources.tables import observed_scan


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark).read.schema("file_path string, line_no int, line string").parquet(
        f"{tables_dir.rstrip('/')}/export_lines.parquet")


def load_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark).read.schema("index_name string, mapping string").parquet(
        f"{tables_dir.rstrip('/')}/index_mappings.parquet")


def under(prefix: str):
    """Lines whose file lies under ``prefix`` (a folder, at any depth)."""
    if not prefix:
        raise ValueError("export path must not be empty")
    folder = prefix.rstrip("/") + "/"
    return F.col("file_path").startswith(folder)


def valid_documents(lines: DataFrame, mappings: DataFrame, index: str) -> tuple[DataFrame, dict]:
    schemas = ix.load_mappings(mappings)
    if index not in schemas:
        raise ValueError(f"no mapping for index {index!r}")
    checked = ix.validate_lines(lines, schemas)
    return checked.where(F.col("status") == ix.STATUS_OK), schemas


def export_table(lines: DataFrame, mappings: DataFrame, index: str, path: str,
                 fields: list[str] | None = None) -> DataFrame:
    """The documents of ``index`` under ``path``, typed by the index's mapping."""
    scoped = lines.where(under(path))
    valid, schemas = valid_documents(scoped, mappings, index)
    return ix.typed_documents(valid, schemas[index], fields)


# ----------------------------------------------------------------- queries


def index_mapping_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per index and top-level field: Spark DDL type and position in the mapping."""
    mappings = load_mappings(spark, tables_dir)
    exploded = mappings.select("index_name", F.explode(ix.mapping_fields("mapping")).alias("f"))
    return exploded.select("index_name", "f.field", "f.spark_type", "f.pos")


def index_export_validation(spark: SparkSession, tables_dir: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Every export line classified against its index mapping; rejected lines are quarantined."""
    lines = load_lines(spark, tables_dir)
    schemas = ix.load_mappings(load_mappings(spark, tables_dir))
    checked = ix.validate_lines(lines, schemas).select("file_path", "line_no", "line", "index_name",
                                                       "status")
    quarantine_path = quarantine_path or work_folder(spark, "export-quarantine")
    write_run(checked.where(F.col("status") != ix.STATUS_OK), quarantine_path)
    return checked.drop("line")


def index_export_scan(spark: SparkSession, tables_dir: str, index: str = "weblog_detail",
                      path: str | None = None, fields: list[str] | None = None) -> DataFrame:
    """The ``weblog_detail`` export, across nested folders, typed by its mapping."""
    return export_table(load_lines(spark, tables_dir), load_mappings(spark, tables_dir), index,
                        path or f"exports/{index}", fields)


def export_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and field: how many documents fill it, hold a null, lack it or hold a value of the wrong type.

    It shows what to mend in a mapping before a typed load: fields that it doesn't name, fields
    that never occur, and types that don't fit the documents.
    """
    schemas = ix.load_mappings(load_mappings(spark, tables_dir))
    # One row an index and field, however many documents there are.
    found = computed_once(ix.count_fields(load_lines(spark, tables_dir), schemas))
    documents = found.groupBy("index_name").agg(F.sum("documents").alias("documents"))
    mapped = spark.createDataFrame([(index, name, True) for index, schema in schemas.items() for name in schema.fieldNames()],
                                   "index_name string, field string, mapped boolean")
    counts = found.where(F.col("field").isNotNull()).drop("documents").join(mapped, ["index_name", "field"], "full")
    filled, nulls, wrong, every = (F.coalesce(name, F.lit(0)) for name in ("filled", "nulls", "wrong_type", "documents"))
    return counts.join(documents, "index_name", "left").select(
        "index_name", "field", F.coalesce("mapped", F.lit(False)).alias("mapped"), filled.alias("filled"), nulls.alias("nulls"),
        (every - filled - nulls - wrong).alias("missing"), wrong.alias("wrong_type"))


METRICS_QUERY = "select time, interval, count from weblog_metrics"


def index_export_sql_job(spark: SparkSession, tables_dir: str, table: str = "weblog_metrics",
                         sql: str = METRICS_QUERY, scan: Observation | None = None) -> DataFrame:
    """Register the ``weblog_metrics`` export as a SQL table and query it.

    The scan counts the documents that the query consumes.  Pass an ``Observation`` as ``scan`` to read
    the count as ``scan.get["records_consumed"]`` once the result has been used.
    """
    docs = export_table(load_lines(spark, tables_dir), load_mappings(spark, tables_dir), table,
                        f"exports/{table}")
    scanned, _ = observed_scan(docs, scan or Observation(f"{table}_scan"))
    scanned.createOrReplaceTempView(table)
    # An observation completes only for a query whose plan names it, and that of plain SQL names just the table.
    return spark.sql(sql).select("*")
