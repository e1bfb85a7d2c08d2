"""Versioned output folders that are replaced atomically by publishing a new manifest.

Overwriting a folder in place loses the previous result if the job fails midway. Instead, each write
goes to a new subfolder and is committed by a numbered manifest that marks it as current. Nothing is
ever deleted: retention of superseded subfolders is left to the owner of the storage.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from landreel.storage.files import Folder

Manifest = dict[str, Any]

_SUBFOLDER_PATTERN = re.compile(r"\d{8}T\d{6}-[0-9a-f]{12}")


class VersionLog:
    """The log of an output's manifests, numbered from 1. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_versions")
        self._known = 0

    @staticmethod
    def _file_name(version: int) -> str:
        return f"{version:010d}.json"

    @staticmethod
    def new_subfolder() -> str:
        """Generate a unique subfolder name that sorts by creation time."""
        return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def latest(self) -> int:
        """Return the latest version, or 0 if none exists. Exponential search avoids listing a long history."""
        stride = 1
        while stride:
            if self._manifests.exists(self._file_name(self._known + stride)):
                self._known += stride
                stride *= 2
            else:
                stride //= 2
        return self._known

    def manifest(self, version: int | None = None) -> Manifest:
        """Read the manifest of ``version`` (the latest by default)."""
        version = self.latest() if version is None else version
        if version < 1:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return json.loads(self._manifests.read(self._file_name(version)))

    def publish(self, manifest: Manifest, after: int | None = None) -> None:
        """Commit ``manifest`` as the next version. Fails if version ``after + 1`` already exists."""
        after = self.latest() if after is None else after
        self._manifests.create(
            self._file_name(after + 1), json.dumps(manifest, indent=1)
        )


@contextmanager
def new_version(spark: SparkSession, path: str, **details: Any) -> Iterator[str]:
    """Yield a folder to write to, and publish it as the current version if the block succeeds."""
    version_log = VersionLog(spark, path)
    subfolder = version_log.new_subfolder()
    yield f"{version_log.path}/{subfolder}"
    version_log.publish({"folder": subfolder, **details})


def current_version(spark: SparkSession, path: str) -> tuple[str, Manifest]:
    """Return the latest folder published by ``new_version`` and its metadata."""
    version_log = VersionLog(spark, path)
    details = version_log.manifest()
    return f"{version_log.path}/{details.pop('folder')}", details


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest folder published by ``new_version``."""
    return current_version(spark, path)[0]


def save_document(spark: SparkSession, path: str, document: Manifest) -> None:
    """Save a small JSON document, such as model parameters, superseding any previous version."""
    VersionLog(spark, path).publish(document)


def load_document(spark: SparkSession, path: str) -> Manifest:
    """Load the latest document saved at ``path``."""
    return VersionLog(spark, path).manifest()


def list_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the subfolders that the current version does not reference, for use by a retention policy.

    These are superseded or orphaned by failed writes. Writes still in progress are also listed.
    """
    version_log = VersionLog(spark, path)
    referenced_folders = set(
        _SUBFOLDER_PATTERN.findall(json.dumps(version_log.manifest()))
    )
    data_folders = filter(
        _SUBFOLDER_PATTERN.fullmatch, Folder(spark, path).subfolders()
    )
    return [
        f"{version_log.path}/{name}"
        for name in data_folders
        if name not in referenced_folders
    ]
