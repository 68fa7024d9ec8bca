"""Folders whose content is replaced as a whole.

Every publication fills a version folder of its own. Once that is complete, an empty marker file with its name appears
under ``_published``; readers take the version with the latest marker. So they always find one complete version, while
another is written and after a run that failed halfway. Earlier versions stay for readers that still use them, until
whoever runs the cluster clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tidewater.session import folder_names

MARKERS = "_published"


class NothingPublished(LookupError):
    """The folder holds no complete version."""


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(folder_names(spark, f"{folder}/{MARKERS}"))


def current(spark: SparkSession, folder: str) -> str:
    """Path of the latest complete version."""
    folder = folder.rstrip("/")
    versions = _versions(spark, folder)
    if not versions:
        raise NothingPublished(folder)
    return f"{folder}/{versions[-1]}"


def publish(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new version folder, then make it the current one. Returns its path.

    If ``write`` fails, readers keep the version they had.
    """
    folder = folder.rstrip("/")
    last = int(_versions(spark, folder)[-1].split("-")[1]) if _versions(spark, folder) else 0
    version = f"version-{last + 1:09d}-{uuid.uuid4().hex}"
    write(f"{folder}/{version}")
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKERS}/{version}")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.createNewFile(marker):
        raise FileExistsError(str(marker))
    return f"{folder}/{version}"
