"""Published models: numbered versions in shared storage, the highest of which is current.

A version's files are written first. A small marker file then makes it current, in one step: readers see all of a
version or none of it. Nothing is changed or removed afterwards, so an older version can still be read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from riskbeam.session import path_exists


def versions(spark: SparkSession, folder: str) -> list[dict]:
    """{version, run, path} of every published version, oldest first; a model has few enough to list."""
    if not path_exists(spark, f"{folder}/published"):
        return []
    found = spark.read.schema("version int, run string, path string").json(f"{folder}/published").where("version is not null")
    return sorted((r.asDict() for r in found.collect()), key=lambda r: r["version"])


def publish(spark: SparkSession, folder: str, run: str, write: Callable[[str], None]) -> int:
    """Publishes what ``write`` puts into the folder that it gets, and returns the number of the version.

    ``run`` names the run that made the model. A run that has published before keeps its version.
    """
    known = versions(spark, folder)
    for version in known:
        if version["run"] == run:
            return version["version"]
    number, path = len(known) + 1, f"{folder}/files/{uuid.uuid4().hex}"
    write(path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/published/{number:06d}.json")
    # The store refuses to create a file twice, so of two runs that publish at once one fails and may try again.
    out = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False)
    out.writeBytes(json.dumps({"version": number, "run": run, "path": path}))
    out.close()
    return number


def current(spark: SparkSession, folder: str) -> dict | None:
    """The current version, None before the first."""
    return (versions(spark, folder) or [None])[-1]
