"""Which stored tables are current.

Jobs write tables to folders of their own and then publish them: one small file
names the folders of every table in an area. The file appears whole or not at
all, so readers see all tables of the last finished build or of the one before,
never a mixture. A table is one folder, or a base with folders of changed rows
laid over it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from bazaar import schemas
from bazaar.operators.versions import newest_state
from bazaar.session import workspace_dir
from bazaar.sources.io import glob_paths, read_marker, write_marker


class NotPublishedError(LookupError):
    """No build has published the table yet."""


def _versions(spark: SparkSession, area: str) -> list[str]:
    return glob_paths(spark, f"{workspace_dir(spark)}/bazaar/{area}/published/version-*.json")


def publish(spark: SparkSession, area: str, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` (name to folders, the base first) the current ones of ``area``.

    Other tables of the area stay as they are. Of two builds that publish at once,
    one starts from what the other has published.
    """
    while True:
        versions = _versions(spark, area)
        current = json.loads(read_marker(spark, versions[-1])) if versions else {}
        number = 1 + int(versions[-1].rsplit("-", 1)[1].removesuffix(".json")) if versions else 0
        try:
            return write_marker(spark, f"{workspace_dir(spark)}/bazaar/{area}/published/version-{number:010d}.json", json.dumps(current | tables))
        except FileExistsError:
            continue


def published_folders(spark: SparkSession, area: str) -> dict[str, list[str]]:
    """The folders of every current table of ``area``, by name."""
    versions = _versions(spark, area)
    return json.loads(read_marker(spark, versions[-1])) if versions else {}


def current_table(spark: SparkSession, area: str, name: str, key: str | tuple[str, ...] | None = None) -> DataFrame:
    """The current version of a table; ``key`` is needed where changed rows lie over a base."""
    tables = published_folders(spark, area)
    if name not in tables:
        raise NotPublishedError(f"{area} has no current {name}")
    declared = schemas.ALL_TABLES.get(name)
    reader = spark.read.schema(declared) if declared else spark.read
    base, *changed = [reader.parquet(folder) for folder in tables[name]]
    return newest_state(base, changed, key) if changed else base
