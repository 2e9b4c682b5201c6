"""Reading and writing Parquet tables with declared schemas.

Tables live in a data folder as ``<folder>/<name>.parquet`` (a file or a
folder of Parquet files). Reads always use a declared schema, and fail
clearly when the stored files lack a declared column, instead of letting
Spark fill the missing column with nulls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantflow.sources import schemas


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema names."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _declared(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def check_columns(spark: SparkSession, path: str | list[str], ddl: str) -> None:
    """Raise MissingColumnError if the Parquet files at ``path`` lack a declared column.

    Only the file footers are read, so the check costs one small listing job.
    """
    paths = [path] if isinstance(path, str) else path
    stored = {f.name for f in spark.read.parquet(*paths).schema.fields}
    missing = [f.name for f in _declared(ddl).fields if f.name not in stored]
    if missing:
        raise MissingColumnError(
            f"table at {path} lacks declared column(s) {', '.join(missing)}; "
            f"it has {', '.join(sorted(stored))}"
        )


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its Hadoop file system."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` names a directory on its Hadoop file system."""
    fs, hpath = file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, path: str | list[str], ddl: str, check: bool = True) -> DataFrame:
    """Read Parquet at ``path``, or at several paths, with the declared schema ``ddl``."""
    if check:
        check_columns(spark, path, ddl)
    return spark.read.schema(ddl).parquet(*([path] if isinstance(path, str) else path))


def read_plant_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "plant_minute"), schemas.REGISTRY)


def read_plant_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "plant_hour"), schemas.REGISTRY)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "plant_production"), schemas.READINGS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "scoring_requests"), schemas.REQUESTS)


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "flower_samples"), schemas.SAMPLES)


def read_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "species_model"), schemas.LINEAR_MODEL)


def read_svm_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "svm_support"), schemas.SVM_SUPPORT)


def read_svm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "svm_pairs"), schemas.SVM_PAIRS)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Uses Spark's dynamic partition overwrite for this one write, so other
    partitions of the stored table are left as they are.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partitions(spark: SparkSession, path: str, column: str, values: list) -> None:
    """Leave partitions ``column = value`` of the stored table without rows.

    A dynamic overwrite does not touch partitions that get no new rows, so
    each of these is overwritten with an empty file.
    """
    empty = spark.createDataFrame([], spark.read.parquet(path).drop(column).schema)
    for value in values:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={folder}")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``, or the SparkContext's
    checkpoint folder. When neither is set, a ``_plantflow`` folder under
    the SQL warehouse (Spark's shared location for managed tables) is used
    and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_plantflow"
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for the outputs of one run of ``job``."""
    return f"{shared_root(spark)}/plantflow-runs/{job}/{uuid.uuid4().hex}"
