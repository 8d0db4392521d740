"""Warehouse layout: versioned Parquet tables under a root folder.

Every write of a table goes to a new folder. A small file names the current version of each
table. Publishing adds the next such file, numbered and never overwritten, so a set of tables
is published together or not at all, a failed write leaves the current versions readable, and
jobs that publish at the same time keep each other's tables. A table
that grows by appends has several current folders, which are read as one.
Versions that the latest file no longer names stay until :func:`unused_versions` are deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

Version = str | list[str]  # one folder below the root, or several after appends


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """``root`` if given, else ``ordermart`` under the session's ``spark.sql.warehouse.dir``."""
    if root:
        return root.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ordermart"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of table ``name``."""
    return read_version(spark, root, current_versions(spark, root)[name])


def version_folders(version: Version) -> list[str]:
    return [version] if isinstance(version, str) else version


def read_version(spark: SparkSession, root: str, version: Version) -> DataFrame:
    return spark.read.parquet(*[table_dir(root, folder) for folder in version_folders(version)])


def scratch_root(spark: SparkSession, root: str) -> str:
    """Shared folder for intermediate tables: ``spark.checkpoint.dir`` when the
    cluster names one, else ``_scratch`` under the warehouse root."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else f"{root.rstrip('/')}/_scratch"


def new_scratch_dir(spark: SparkSession, root: str) -> str:
    """A fresh folder under :func:`scratch_root`, unique to this run."""
    return f"{scratch_root(spark, root)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return a DataFrame reading it back.

    This cuts the lineage: validations and final writes read the stored rows instead
    of recomputing the plan, and a lost executor only re-reads files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite ``path`` unless it is absent or a table a Spark job wrote.

    Overwriting deletes the folder's contents; a folder without Spark's ``_SUCCESS``
    marker (a user's folder, or an unrelated one) is never replaced.
    """
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        raise FileExistsError(f"{path} exists and is not a table written by Spark; refusing to replace it")


def _moved(fs, source, target) -> bool:
    return fs.rename(source, target)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then put it in the place of ``path``.

    A failed write leaves ``path`` as it was. The earlier output is kept beside it, as
    ``<path>.replaced-<id>``.
    """
    check_replaceable(spark, path)
    run = uuid.uuid4().hex
    fresh = f"{path.rstrip('/')}.new-{run}"
    try:
        write(fresh)
        fs, target = _fs_path(spark, path)
        aside = _fs_path(spark, f"{path.rstrip('/')}.replaced-{run}")[1]
        replaces = fs.exists(target)
        if replaces and not fs.rename(target, aside):
            raise OSError(f"cannot set {path} aside")
        if not _moved(fs, _fs_path(spark, fresh)[1], target):
            if replaces:
                fs.rename(aside, target)
            raise OSError(f"cannot move the new output to {path}")
    except BaseException:
        remove_dir(spark, fresh)
        raise


def _published(spark: SparkSession, root: str) -> int:
    """The number of the latest file that names the current versions; 0 if there is none."""
    fs, pattern = _fs_path(spark, _publication(root, "*"))
    return max((int(status.getPath().getName().partition(".")[0]) for status in fs.globStatus(pattern) or []), default=0)


def _publication(root: str, number: int | str) -> str:
    return f"{root.rstrip('/')}/_published/{number}.json"


def _read_publication(spark: SparkSession, root: str, number: int) -> dict[str, Version]:
    if not number:
        return {}
    fs, path = _fs_path(spark, _publication(root, number))
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current_versions(spark: SparkSession, root: str) -> dict[str, Version]:
    """Folders of each table's current version, relative to ``root``."""
    return _read_publication(spark, root, _published(spark, root))


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and return it; readers do not see it yet."""
    version = f"_versions/{name}/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    try:
        writer.parquet(table_dir(root, version))
    except BaseException:
        remove_dir(df.sparkSession, table_dir(root, version))
        raise
    return version


def publish_versions(spark: SparkSession, root: str, versions: Mapping[str, Version]) -> None:
    """Make ``versions`` (table name to version) current, all in one step.

    When another job publishes first, its tables are taken over and the next number is tried.
    """
    jvm = spark.sparkContext._jvm
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    while True:
        number = _published(spark, root)
        fs, fresh = _fs_path(spark, f"{root.rstrip('/')}/_published/new-{uuid.uuid4().hex}")
        out = fs.create(fresh)
        out.write(bytearray(json.dumps(_read_publication(spark, root, number) | versions, indent=1).encode()))
        out.close()
        target = fs.makeQualified(_fs_path(spark, _publication(root, number + 1))[1])
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        try:
            files.rename(fs.makeQualified(fresh), target, no_options)  # never overwrites
            return
        except Py4JJavaError as error:
            fs.delete(fresh, False)
            if not fs.exists(target):
                raise error


def discard_versions(spark: SparkSession, root: str, versions: dict[str, str]) -> None:
    """Delete versions that this run wrote and did not publish."""
    for version in versions.values():
        remove_dir(spark, table_dir(root, version))


def unused_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of versions that are no longer current, for a clean-up when no reader needs them."""
    current = {table_dir(root, folder) for version in current_versions(spark, root).values() for folder in version_folders(version)}
    fs, pattern = _fs_path(spark, f"{root.rstrip('/')}/_versions/{{*,*/*}}/" + "[0-9a-f]" * 32)
    found = [status.getPath().toUri().getPath() for status in fs.globStatus(pattern) or []]
    return sorted(path for path in found if not any(path.endswith(kept.partition("_versions")[2]) for kept in current))


def replace_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> None:
    """Make ``df`` the content of table ``name`` under ``root``."""
    publish_versions(df.sparkSession, root, {name: write_version(df, root, name, partition_by)})


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the current run (its scratch folder)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


class ValidationError(RuntimeError):
    """New tables break a constraint; nothing was published."""


def create_warehouse(spark: SparkSession, root: str) -> None:
    """Recreate the six warehouse tables empty, with their current columns and types.

    Tables that exist, whatever their columns, are replaced together.
    """
    from pyspark.sql import types as T

    from ordermart import schemas

    def struct(cols: list[str], types: dict) -> T.StructType:
        return T.StructType([T.StructField(c, types[c]) for c in cols])

    stg_types = {f.name: f.dataType for f in schemas.STAGING_SCHEMA.fields}
    key = T.LongType()
    common = {**stg_types, "created_at": T.TimestampType(), "customer_key": key, "product_key": key, "geo_key": key,
              "ship_mode_key": key, "sales_key": key}
    tables = {
        "stg_orders": schemas.STAGING_SCHEMA,
        "dim_customer": struct(schemas.DIM_CUSTOMER_COLUMNS, common),
        "dim_product": struct(schemas.DIM_PRODUCT_COLUMNS, common),
        "dim_geo": struct(schemas.DIM_GEO_COLUMNS, common),
        "dim_ship_mode": struct(schemas.DIM_SHIP_MODE_COLUMNS, common),
        "fact_sales": struct(schemas.FACT_COLUMNS, common),
    }
    empty = {name: write_version(spark.createDataFrame([], schema), root, name) for name, schema in tables.items()}
    publish_versions(spark, root, empty)
