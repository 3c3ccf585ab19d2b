"""Atomic, versioned publishing of a run's outputs.

A run writes to a new subdirectory of the output directory and then adds a numbered commit marker
that points to it. Readers use the highest-numbered marker. A rerun therefore replaces the entire
output, an interrupted run leaves the previous output intact, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.sources.scratch import create_scratch_dir, run_concurrently
from cohortkeep.sources.sinks import Writer
from cohortkeep.sources.storage import StoragePath

_MARKER_DIR = "_published"
_MARKER_NAME_PATTERN = re.compile(r"(\d{9})\.json")

_log = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


@dataclass(frozen=True)
class Version:
    """One run's subdirectory of an output directory, with the metadata that the run recorded."""

    root: str
    number: int
    folder: str
    properties: Mapping[str, Any] = field(default_factory=dict)

    def path(self, output: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{self.folder}/{output}"


def get_latest_version(spark: SparkSession, output_dir: str) -> Version | None:
    """Return the latest published version in an output directory, or None if there is none."""
    marker_dir = StoragePath(spark, output_dir) / _MARKER_DIR
    matches = [
        match
        for name in marker_dir.names()
        if (match := _MARKER_NAME_PATTERN.fullmatch(name))
    ]
    if not matches:
        return None
    latest_match = matches[-1]
    marker = json.loads((marker_dir / latest_match[0]).read_text())
    return Version(
        str(output_dir), int(latest_match[1]), marker["folder"], marker["properties"]
    )


def get_published_path(spark: SparkSession, output_dir: str, output: str) -> str:
    """Return the path of the named output in the latest published version."""
    version = get_latest_version(spark, output_dir)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}.")
    return version.path(output)


def next_version(output_dir: str, previous: Version | None) -> Version:
    """Return the next version, inheriting properties. Each attempt gets a unique directory."""
    number, properties = (
        (previous.number + 1, previous.properties) if previous else (1, {})
    )
    return Version(
        str(output_dir), number, f"v{number:06d}-{uuid.uuid4().hex[:8]}", properties
    )


def write_version(
    spark: SparkSession, version: Version, outputs: Mapping[str, Writer]
) -> None:
    """Write the outputs concurrently and then publish them with a commit marker.

    Raises:
        FileExistsError: A concurrent run has already published this version number.
    """
    run_concurrently(
        spark, *(partial(write, version.path(name)) for name, write in outputs.items())
    )
    marker = StoragePath(
        spark, f"{version.root}/{_MARKER_DIR}/{version.number:09d}.json"
    )
    marker.create_with_text(
        json.dumps(
            {"folder": version.folder, "properties": version.properties}, indent=1
        )
    )
    _log.info("Published %s in %s", ", ".join(outputs), version.path(""))


def publish(spark: SparkSession, output_dir: str | None, **outputs: Writer) -> Version:
    """Publish named outputs as the next version in ``output_dir`` (a scratch directory if None)."""
    if output_dir is None:
        version = next_version(create_scratch_dir(spark), None)
    else:
        version = next_version(output_dir, get_latest_version(spark, output_dir))
    write_version(spark, version, outputs)
    return version


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Fail a strict run before it publishes anything if any row was rejected."""
    if (sample_row := rejected_df.first()) is not None:
        raise RejectedInputError(
            f"Some input was rejected, such as {sample_row.asDict()}."
        )
