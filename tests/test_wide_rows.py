"""Large values must be shuffled only a few times, however many steps process their rows."""

from __future__ import annotations

import random

import pytest

from cohortkeep.jobs import discover_all_jobs
from cohortkeep.tuning import SMALL_INPUT_BYTES
from tests import builders as b
from tests.costs import measure_shuffle_bytes

N_FILES, VALUE_BYTES = 20, 50_000


@pytest.fixture
def crossings(tuned, land):
    """Return a function that runs a job and reports how many times annotations are shuffled.

    Each input file has one incompressible annotation, so shuffle bytes approximate the count.
    """
    spark = tuned({SMALL_INPUT_BYTES: 0})
    rng = random.Random(2)

    def make_response(file_index: int, day: int) -> dict:
        guid = f"G{file_index}"
        site = rng.randbytes(VALUE_BYTES // 2).hex()
        record = b.sample(
            str(file_index), f"{b.POOL_PREFIX}/{file_index}.bam", guid=guid, site=site
        )
        return b.samples(day * N_FILES + file_index, record, guid=guid, at=day)

    def measure_shuffle_ratio(
        job_name: str, *dirs: str, arrival_day: int | None = 1, **options
    ) -> float:
        data_dir = land(
            guid_responses=[
                make_response(n, arrival_day) for n in range(N_FILES) if arrival_day
            ]
        )

        def run_job() -> None:
            assert (
                len(
                    discover_all_jobs()[job_name](
                        spark, data_dir, *dirs, **options
                    ).collect()
                )
                == N_FILES
            )

        return measure_shuffle_bytes(spark, run_job) / (N_FILES * VALUE_BYTES)

    land(
        catalog_entities=[
            b.folder(2, "archive_data"),
            b.make_entity(3, "0.bam", "old", 4),
        ]
    )
    return measure_shuffle_ratio


def test_streaming_sync_avoids_extra_shuffles_of_bodies_and_annotations(crossings):
    assert crossings("stream_catalog_sync") < 2.5
