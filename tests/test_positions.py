"""Large values fetched by row position after filtering must match those from a regular scan."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from cohortkeep.operators import submissions
from cohortkeep.plans import collection_exports, documents, records, templates
from cohortkeep.plans.inputs import Archive
from cohortkeep.plans.submissions import collection_files, scan_file_contents
from cohortkeep.sources.positions import can_fetch, fetch_by_position, with_positions
from cohortkeep.sources.row_groups import POSITION_COLUMN, with_cells
from cohortkeep.terms import DATA_FILE
from cohortkeep.tuning import BLOOM_FILTER_BITS, PARTITION_ROWS, SMALL_INPUT_BYTES
from tests import builders as b
from tests.costs import measure_max_task_share, count_shuffled_rows
from tests.results import to_multiset, query_reference_relation, get_physical_plan

FETCH_BY_POSITION_CONF = {BLOOM_FILTER_BITS: 0, SMALL_INPUT_BYTES: 0}


def write_cells(path, ids: range, column_name: str = "cell", group: int = 300) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    cells = pa.array(
        [f"é{n}" * (n % 4) if n % 7 else None for n in ids], pa.large_string()
    )
    table = pa.table({"id": pa.array(ids, pa.int64()), column_name: cells})
    pq.write_table(table, path, row_group_size=group)


def fetch_matching_cells(scan_df, condition: str):
    return fetch_by_position(
        with_positions(scan_df).drop("cell").filter(condition), scan_df.schema["cell"]
    )


@pytest.mark.parametrize("condition", ["true", "id % 299 = 1 OR id % 300 = 0", "false"])
def test_fetch_matches_scan_across_files_splits_row_groups_and_batches(
    spark, tmp_path, condition
):
    session = spark.newSession()
    table_dir = tmp_path / "100% ü +"
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    write_cells(table_dir / "kind=a%2Fb" / "long.parquet", range(3000))
    write_cells(table_dir / "kind=c" / "empty.parquet", range(0))
    write_cells(
        table_dir / "kind=c" / "upper.parquet", range(3000, 3400), "CELL", group=1000
    )
    write_cells(table_dir / "kind=c" / "without.parquet", range(3400, 4000), "other")
    scan_df = session.read.schema("id bigint, cell string").parquet(str(table_dir))
    assert can_fetch(scan_df)
    assert to_multiset(
        fetch_matching_cells(scan_df, condition), *scan_df.columns
    ) == to_multiset(scan_df.filter(condition))


def test_fetch_reads_only_required_row_groups_and_limits_batch_size(
    tmp_path, monkeypatch
):
    write_cells(path := tmp_path / "cells.parquet", range(3000))
    row_groups_read = []
    original_iter_batches = pq.ParquetFile.iter_batches

    def spy_iter_batches(self, batch_size, row_groups, *args, **kwargs):
        row_groups_read.extend(row_groups)
        return original_iter_batches(self, batch_size, row_groups, *args, **kwargs)

    monkeypatch.setattr(pq.ParquetFile, "iter_batches", spy_iter_batches)
    row_indexes = [305, *[597] * 1000, 2997]
    file_info = {"file": path.as_uri(), "size": path.stat().st_size}
    input_batch = pa.record_batch(
        {
            "id": row_indexes,
            POSITION_COLUMN: [file_info | {"row": n} for n in row_indexes],
        }
    )
    batches = list(
        with_cells(iter([input_batch[:0], input_batch]), pa.field("cell", pa.string()))
    )
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"id": n, "cell": f"é{n}"} for n in row_indexes
    ]
    assert row_groups_read == [1, 9] and max(map(len, batches)) <= 128


def test_fetch_fails_if_file_is_replaced_after_planning(spark, tmp_path):
    write_cells(tmp_path / "cells.parquet", range(10))
    fetched_df = fetch_matching_cells(spark.read.parquet(str(tmp_path)), "true")
    write_cells(tmp_path / "cells.parquet", range(5, 500))
    with pytest.raises(PythonException, match="has been replaced"):
        fetched_df.collect()


def test_cannot_fetch_by_position_from_non_parquet_sources(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("1,a\n")
    assert not can_fetch(spark.range(3)) and not can_fetch(
        spark.read.csv(str(tmp_path))
    )


@pytest.mark.parametrize(
    "job", [records.explode_records, collection_files, scan_file_contents]
)
def test_jobs_match_reference_when_fetching_by_position(tuned, awkward_dir, job):
    assert to_multiset(job(tuned(FETCH_BY_POSITION_CONF), awkward_dir)) == to_multiset(
        query_reference_relation(awkward_dir, job.__name__)
    )


@pytest.mark.parametrize(
    "sizes",
    [{SMALL_INPUT_BYTES: 0}, FETCH_BY_POSITION_CONF],
    ids=["filter", "position"],
)
@pytest.mark.parametrize(
    "job",
    [
        templates.scan_template_csv,
        templates.template_validation,
        templates.submission_guids,
        templates.submitted_file_mapping,
        collection_exports.collection_guids,
        collection_exports.collection_original_manifests,
    ],
)
def test_template_jobs_match_reference_with_large_table_strategies(
    tuned, awkward_dir, job, sizes
):
    assert to_multiset(job(tuned(sizes), awkward_dir)) == to_multiset(
        query_reference_relation(awkward_dir, job.__name__)
    )


@pytest.mark.parametrize(
    ("sizes", "most"), [({SMALL_INPUT_BYTES: 0}, 100), (FETCH_BY_POSITION_CONF, 0)]
)
def test_unrequested_templates_are_not_shuffled(tuned, land, sizes, most):
    csv_by_uri = {
        f"s3://b/{n}": f"genomics_sample,03\nsubjectkey\nG{n}\n" for n in range(2000)
    }
    data_dir = land(
        submission_files=[
            b.listing(n, uri, DATA_FILE) for n, uri in enumerate(csv_by_uri)
        ],
        stored_objects=[b.stored(uri, text) for uri, text in csv_by_uri.items()],
    )
    archive = Archive(tuned(sizes), data_dir)
    files_df = archive.listed_files().filter("file_id < 40")
    chunks_df = archive.template_pieces(files_df, ["genomics_sample"])
    assert (
        count_shuffled_rows(chunks_df, "content")
        + count_shuffled_rows(chunks_df, "text")
        <= most
    )
    assert to_multiset(chunks_df.selectExpr("file_id", "data_rows[0]")) == {
        (n, f"G{n}"): 1 for n in range(40)
    }


def test_guid_filter_accepts_a_dataframe(tuned, land):
    data_dir = land(
        guid_responses=[b.samples(n, guid=f"G{n % 3}", at=n) for n in range(9)]
    )
    spark = tuned(FETCH_BY_POSITION_CONF)
    guids_df = (
        Archive(spark, data_dir).table("guid_responses").filter("response_id < 2")
    )
    latest_df = documents.scan_guid_data(spark, data_dir, guids=guids_df)
    assert "MapInArrow" in get_physical_plan(latest_df)
    assert set(to_multiset(latest_df, "response_id", "body")) == {
        (n, b.document([])) for n in (6, 7)
    }


def test_content_join_avoids_shuffling_content_and_spreads_hot_key_across_tasks(
    tuned, land
):
    listings = [
        b.listing(n, f"s3://b/{n if n < 100 else 1}", DATA_FILE) for n in range(3000)
    ]
    data_dir = land(
        submission_files=[*listings, b.listing(-1, None)],
        stored_objects=[b.stored(f"s3://b/{n}", f"s3://b/{n}") for n in range(1, 2000)],
    )
    archive = Archive(tuned(FETCH_BY_POSITION_CONF | {PARTITION_ROWS: 100}), data_dir)
    files_df = submissions.with_role(archive.listed_files())
    joined_df = submissions.with_content(files_df, archive.table("stored_objects"))
    assert (
        count_shuffled_rows(joined_df, "content") == 0
        and measure_max_task_share(joined_df) < 0.25
    )
    assert to_multiset(
        joined_df.selectExpr("content_state", "string(content) = file_remote_path")
    ) == {
        ("absent", None): 1,
        ("text", True): 2999,
        ("skipped", None): 1,
    }
