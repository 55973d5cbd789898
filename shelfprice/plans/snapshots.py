"""Snapshot-file jobs over a folder of tables: typing, choosing, exporting, loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import quality as Q
from ..operators.changes import catalog_changes as compare_versions
from ..session import new_run_dir
from ..sources import snapshots as S
from ..sources.tables import read_table, write_version


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_rows")


def typed_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot text rows typed into catalog rows.

    ``validation``, written in the same run, counts each file's rows and
    those without a SKU or name.
    """
    rows = _rows(spark, data_dir)
    write_version(S.validation_report(rows), out_dir or new_run_dir(spark, "typed-snapshot"), "validation", 1)
    return S.typed_snapshot(rows)


def latest_full_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's newest full catalog snapshot, typed."""
    return S.latest_full_snapshot(_rows(spark, data_dir))


def resolve_category_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store and category from its newest category file, else the full snapshot."""
    return S.resolve_category_source(_rows(spark, data_dir))


def replace_category(spark: SparkSession, data_dir: str, category: str = "bebidas.html") -> DataFrame:
    """Latest full snapshots with one category replaced by its newest category file."""
    return S.replace_category(_rows(spark, data_dir), category)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each full snapshot changed against the store's one before it."""
    return compare_versions(_rows(spark, data_dir))


def catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file: missing SKUs, missing bulk prices, duplicated SKUs."""
    return Q.catalog_quality(S.typed_snapshot(_rows(spark, data_dir)))


def unnormalized_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the first fifteen names of its latest full snapshot without a unit."""
    return Q.unnormalized_sample(S.latest_full_snapshot(_rows(spark, data_dir)))


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records projected onto the history fields."""
    return H.conform_history(_rows(spark, data_dir))


def snapshot_export(spark: SparkSession, data_dir: str, run_id: str = "export", out_dir: str | None = None) -> DataFrame:
    """Write the latest full snapshots as CSV and JSON-lines versions; read the CSV back.

    Versions go under ``<out_dir>/csv/run_id=<run_id>`` and
    ``<out_dir>/json/run_id=<run_id>``. An empty input writes nothing and
    returns no rows.
    """
    target = out_dir or new_run_dir(spark, "snapshot-export")
    snapshot = S.latest_full_snapshot(_rows(spark, data_dir)).select(*S.EXPORT_COLUMNS)
    csv_path, json_path = f"{target}/csv/run_id={run_id}", f"{target}/json/run_id={run_id}"
    if not S.write_catalog_csv(snapshot, csv_path):
        return spark.createDataFrame([], S.EXPORT_SCHEMA)
    S.write_catalog_json(snapshot, json_path)
    return S.read_catalog_csv(spark, csv_path).select(*S.EXPORT_COLUMNS)


def catalog_partition_overwrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace only refreshed (store, category) partitions of a catalog table.

    The table starts as the latest full snapshots, partitioned by store and
    category. Fresh rows are the newest category file of each (store,
    category) stamped after that store's full snapshot. Writing them with
    dynamic partition overwrite replaces exactly the partitions they touch;
    writing them twice gives the same table.
    """
    cols = ["file_store", "category", "file_name", "line_no", "sku", "name", "bulk_price", "single_price", "scraped_at"]
    rows = _rows(spark, data_dir)
    table = f"{out_dir or new_run_dir(spark, 'catalog-table')}/catalog"
    full = S.latest_full_snapshot(rows)
    keyed, keys = _with_partition_keys(full.select(*cols), ["file_store", "category"])
    keyed.write.mode("errorifexists").partitionBy(*keys).parquet(table)
    newest = S.newest_category_files(rows)
    stamps = S.latest_full_files(rows).select("file_store", "full_stamp")
    later = newest.join(stamps, "file_store").where(F.col("run_stamp") > F.col("full_stamp"))
    fresh = S.category_file_rows(rows, later.drop("full_stamp")).select(*cols)
    overwrite_partitions(fresh, table, ["file_store", "category"])
    overwrite_partitions(fresh, table, ["file_store", "category"])
    return spark.read.parquet(table).select(*cols)


def _with_partition_keys(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with a key column to partition by for each of ``columns``, and the keys' names.

    A folder name can't tell an empty text from null, nor a number from text,
    so the columns themselves stay in the files.
    """
    keys = {f"{c}_key": F.concat(F.lit("_"), F.col(c)) for c in columns}
    return df.withColumns(keys), list(keys)


def overwrite_partitions(fresh: DataFrame, path: str, partition_cols: list[str]) -> bool:
    """Replace exactly the partitions present in ``fresh``; an empty set changes nothing."""
    if fresh.isEmpty():
        return False
    keyed, keys = _with_partition_keys(fresh, partition_cols)
    (
        keyed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    return True


def append_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append conformed snapshot rows to a history table; report loaded and total.

    The table is created from the existing history when absent. Rows are
    only appended: loading a file twice duplicates its rows by design, and
    existing rows are never rewritten.
    """
    table = f"{table_dir or new_run_dir(spark, 'history-table')}/history"
    history = read_table(spark, data_dir, "price_history")
    if not _exists(spark, table):
        history.select(*H.HISTORY_COLUMNS, "loaded_at").write.mode("errorifexists").parquet(table)
    conformed = H.conform_history(_rows(spark, data_dir))
    loaded = append_conformed(conformed, table)
    total = spark.read.parquet(table).count()
    return spark.createDataFrame([(loaded, total)], "loaded bigint, total bigint")


def append_conformed(conformed: DataFrame, table: str) -> int:
    """Append conformed rows (history columns plus a load time) and count them."""
    stamped = conformed.select(*H.HISTORY_COLUMNS).withColumn(
        "loaded_at", F.localtimestamp().cast("timestamp_ntz")
    )
    spark = conformed.sparkSession
    before = spark.read.parquet(table).count()
    stamped.write.mode("append").parquet(table)
    return spark.read.parquet(table).count() - before



def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
