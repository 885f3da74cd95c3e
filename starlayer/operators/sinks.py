"""Writing layers and publishing them by name.

Every write replaces its target (full refresh). Multi-table runs write into their own run folder
first and only then point the catalog names at it, so readers never see a half-written star.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str, concurrent: int = 4) -> dict[str, str]:
    """Write each table to ``<root>/<name>``; returns name -> path.

    The writes are independent Spark jobs, submitted from a few threads so that small tables
    (dimensions) do not wait behind the large one (the fact) and the cluster stays busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    base = root.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        futures = {name: pool.submit(write_layer, df, f"{base}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def completed(spark: SparkSession, path: str) -> bool:
    """True when a previous write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, database: str, locations: Mapping[str, str]) -> list[str]:
    """Register each written table under ``<database>.<name>``, replacing an existing name.

    The tables are external: the catalog points at the Parquet already written, so publishing
    moves no data and a rerun simply repoints the names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, path in locations.items():
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            # Repoint in one catalog operation: readers see the old or the new table, never none.
            try:
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                spark.sql(f"REFRESH TABLE {qualified}")
                names.append(f"{database}.{name}")
                continue
            except Exception:
                spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        names.append(f"{database}.{name}")
    return names


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created earlier in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a table stored as a folder of parts, False for a single file."""
    hpath, fs = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the committed version of a versioned table, or None before its first commit."""
    hpath, fs = _fs(spark, f"{root.rstrip('/')}/_CURRENT")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        name = reader.readLine()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


def set_current(spark: SparkSession, root: str, version: str) -> str:
    """Make the already written ``<root>/<version>`` the version readers follow."""
    new, fs = _fs(spark, f"{root.rstrip('/')}/_CURRENT_{version}")
    out = fs.create(new, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    # One rename, so that a stop at any moment leaves either the old version current or the new one.
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    replace = sc._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    current, _ = _fs(spark, f"{root.rstrip('/')}/_CURRENT")
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(new, current, replace)
    return f"{root.rstrip('/')}/{version}"


def commit_version(spark: SparkSession, df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and only then make it current.

    Readers follow ``_CURRENT``, so they see either the previous version or the new one, never
    a partly written table. Earlier versions stay in place for readers still using them.
    """
    write_layer(df, f"{root.rstrip('/')}/{version}")
    return set_current(spark, root, version)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Replace only the partitions ``df`` holds rows for; every other partition stays untouched.

    Rows are brought together by partition first, so that a partition gets few files; a very large
    partition is split again by adaptive execution.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def holds_data(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has committed files; an interrupted first write leaves only hidden ones."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hpath))
