"""Publish results as plain Parquet directories that can be read without this library."""

import json

from pyspark.sql import DataFrame

from spokewise.sources.folder import HadoopFolder

_MANIFEST = "_published.json"
_VERSIONS_DIR = "_editions"


def publish_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Publish ``df`` as a plain Parquet table at ``path`` and read it back.

    Data is staged in a hidden directory first, so a failed write leaves the previous table intact.
    The previous files or partitions are then moved to the hidden ``_editions`` directory, and the
    new ones are moved into place. A manifest tracks them throughout, so the next run recovers from
    a failure between moves, and other files under ``path`` are never touched. Versions written by
    this run are deleted once replaced; older ones are left to the directory's retention policy.
    """
    spark = df.sparkSession
    table_dir = HadoopFolder(spark, path)
    versions_dir = HadoopFolder(spark, table_dir / _VERSIONS_DIR)
    version = versions_dir.new_name("edition-")
    df.write.partitionBy(*partition_by).parquet(versions_dir / version)
    names = versions_dir.names_in(version)

    manifest = (
        json.loads(table_dir.read_text(_MANIFEST))
        if table_dir.exists(_MANIFEST)
        else {}
    )
    if conflicts := [
        name for name in names if name not in manifest and table_dir.exists(name)
    ]:
        versions_dir.discard(version)
        raise FileExistsError(
            f"{table_dir / conflicts[0]} was not published by this library"
        )
    for name, previous_version in manifest.items():
        if table_dir.exists(name):
            versions_dir.make_folder(previous_version)
            table_dir.rename(name, f"{_VERSIONS_DIR}/{previous_version}/{name}")
    table_dir.replace_text(
        _MANIFEST, json.dumps(dict.fromkeys(names, version), indent=1)
    )
    for name in names:
        table_dir.rename(f"{_VERSIONS_DIR}/{version}/{name}", name)
    versions_dir.discard_own(except_for={version})
    reader = spark.read.schema(df.schema).option("basePath", table_dir.path)
    return reader.parquet(*(table_dir / name for name in names)).select(*df.columns)
