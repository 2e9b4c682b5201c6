"""Tables that readers always see whole, also while a job replaces them or dies doing so.

A published table is a folder. Its rows lie in ``data/<run>``, and each file
``versions/<number>.json`` names the data folders that make up one version.
A writer first stores its rows in a new data folder and only then adds the
next version file, under its final name in a single rename. Readers take the
highest version. Rows of a writer that failed belong to no version, and
earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plantflow.sources.tables import file_system, read_table


class NotPublishedError(ValueError):
    """No version of the table was ever published at the given path."""


class Version(NamedTuple):
    """One state of a published table: its number, data folders, and what the writer noted."""

    number: int
    parts: list[str]
    note: dict


def _version_file(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/versions/{number:012d}.json"


def version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """Version ``number`` of the table at ``path``, or its latest; None if there is none."""
    fs, folder = file_system(spark, f"{path.rstrip('/')}/versions")
    if not fs.exists(folder):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
    wanted = max(numbers, default=None) if number is None else number
    if wanted not in numbers:
        return None
    text = spark.read.text(_version_file(path, wanted), wholetext=True).first()[0]
    return Version(wanted, **json.loads(text))


def write_part(df: DataFrame, path: str) -> str:
    """Store rows for the table at ``path`` without making them part of it; returns their folder's name."""
    part = uuid.uuid4().hex
    df.write.parquet(f"{path.rstrip('/')}/data/{part}")
    return part


def switch(spark: SparkSession, path: str, parts: list[str], note: dict | None = None, after: int | None = None) -> Version:
    """Make ``parts`` the version after number ``after``, or after the latest; fails if another writer was faster."""
    if after is None:
        last = version(spark, path)
        after = last.number if last else 0
    new = Version(after + 1, parts, note or {})
    fs, target = file_system(spark, _version_file(path, new.number))
    _, draft = file_system(spark, f"{path.rstrip('/')}/drafts/{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps({"parts": new.parts, "note": new.note}).encode())
    out.close()
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another writer published version {new.number} of {path}")
    return new


def publish(df: DataFrame, path: str, note: dict | None = None) -> Version:
    """Replace the table at ``path`` by ``df`` in full."""
    return switch(df.sparkSession, path, [write_part(df, path)], note)


def read_published(spark: SparkSession, path: str, ddl: str, number: int | None = None) -> DataFrame:
    """The latest version of the table at ``path``, or version ``number``, with declared columns."""
    found = version(spark, path, number)
    if found is None:
        raise NotPublishedError(f"no table is published at {path}")
    if not found.parts:
        return spark.createDataFrame([], ddl)
    return read_table(spark, [f"{path.rstrip('/')}/data/{part}" for part in found.parts], ddl)
