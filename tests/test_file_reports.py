"""Test the submission, mirror and catalog reports against hand-computed expected rows."""

from __future__ import annotations

import base64
import uuid

import pytest

from cohortkeep.plans import (
    annotate,
    catalog,
    drift,
    files,
    inventory,
    specimens,
    templates,
)
from cohortkeep.terms import ASSOCIATED_FILE, DATA_FILE, SAMPLE
from tests import builders as b
from tests.builders import MIRROR_PREFIX, POOL_PREFIX
from tests.results import to_multiset, expected_multiset


def slug(path: str) -> str:
    return base64.urlsafe_b64encode(
        uuid.uuid3(uuid.NAMESPACE_URL, path).bytes
    ).decode()[:22]


@pytest.fixture
def drifted(land):
    """Write three submitted samples (one since corrected, one withdrawn) and one added later."""
    manifest = """genomics_sample,3
subjectkey,experiment_id,src_subject_id,sample_id_original,site,sample_id_biorepository
G1,600,007,kept,old site,T1
G1,nan,007,bare,,T1
G1,600,7,kept,,T1
G1,600,7,kept,again,T1
"""
    current_samples = [
        b.sample("1", sample_id_original="kept", site="new site", sample_amount="nan"),
        b.sample("2", sample_id_original="kept", site="Newer site"),
        b.sample(
            "3",
            sample_id_original="bare",
            experiment_id="",
            sample_id_biorepository=None,
        ),
        b.sample("4", sample_id_original="added"),
        b.sample("5", sample_id_original="of another collection", collections=(2,)),
    ]
    return land(
        submission_responses=b.make_submission_responses(b.submission("10")),
        submission_files=[b.listing(1, "m.csv", DATA_FILE)],
        stored_objects=[b.stored("m.csv", manifest)],
        guid_responses=[b.samples(1, *current_samples)],
    )


def test_manifest_diff(spark, drifted):
    assert to_multiset(drift.manifest_diff(spark, drifted)) == expected_multiset(
        ("1", "10", 3, "G1", "600", "7", "kept", None, None, None),
        ("1", "10", 4, "G1", "600", "7", "kept", None, "again", None),
    )


def test_manifest_key_diff(spark, drifted):
    assert to_multiset(drift.manifest_key_diff(spark, drifted)) == expected_multiset(
        ("G1", "600", "7", "kept", "submitted_only"),
        ("G1", "600", "007", "added", "current_only"),
    )


def test_manifest_field_drift(spark, drifted):
    assert to_multiset(drift.manifest_field_drift(spark, drifted)) == expected_multiset(
        ("1", "10", 1, "site", "old site", "Newer site"),
        ("1", "10", 2, "sample_id_biorepository", "T1", None),
    )


def test_sample_sheet_progress(spark, drifted, land):
    columns = (
        "line_id",
        "subjectkey",
        "experiment_id",
        "src_subject_id",
        "sample_id_original",
    )
    lines = [
        (1, "G1", "nan", "007", "bare"),
        (2, "G1", "600", "7", "kept"),
        (3, "G2", ""),
    ]
    data_dir = land(sample_sheet=[dict(zip(columns, line)) for line in lines])
    assert to_multiset(
        drift.sample_sheet_progress(spark, data_dir)
    ) == expected_multiset(
        (1, "G1", None, "007", "bare", "current"),
        (2, "G1", "600", "7", "kept", "submitted"),
        (3, "G2", None, None, None, "planned"),
    )


def test_unpivot_file_slots(spark, land):
    slots = {
        "data_file1": "a",
        "data_file1_type": "BAM",
        "data_file2": "nan",
        "data_file4": "d",
    }
    sheet = [
        {"line_id": 1, "organism": "Homo Sapiens"} | slots,
        {"data_file1_type": "FASTQ"},
    ]
    result = specimens.unpivot_file_slots(spark, land(sample_sheet=sheet))
    assert to_multiset(
        result, "line_id", "slot", "data_file", "file_format", "md5", "species"
    ) == expected_multiset(
        (1, 1, "a", "bam", None, "Human"), (1, 4, "d", None, None, "Human")
    )


def test_dataset_map_audit(spark, land):
    samples = [
        b.sample("1", f"{POOL_PREFIX}/a"),
        b.sample("2", f"{POOL_PREFIX}/b", dataset=101),
        b.sample("3"),
    ]
    mappings = [("100", "10", SAMPLE), ("100", "10", SAMPLE), ("100", "11", SAMPLE)]
    mappings += [("101", "10", "another type"), ("102", None, SAMPLE)]
    rows = [
        dict(zip(("dataset_id", "submission_id", "short_name"), row))
        for row in mappings
    ]
    data_dir = land(guid_responses=[b.samples(1, *samples)], dataset_map=rows)
    assert to_multiset(drift.dataset_map_audit(spark, data_dir)) == expected_multiset(
        ("100", "10", 1, 2, "ok"),
        ("100", "11", 0, 1, "no_records"),
        ("101", "10", 1, 0, "not_in_map"),
    )


def test_file_reconciliation(spark, land):
    listings = [
        b.listing(1, "ok", md5sum="AA", size="?"),
        b.listing(2, "ok", md5sum=None),
        b.listing(3, "md5", md5sum="bb", size="6"),
        b.listing(4, "size", size="6"),
        b.listing(5, "spare"),
        b.listing(6, "lacking", status="Failed"),
        b.listing(7, None),
    ]
    responses = [b.samples(1, b.sample("1", "ok", "md5", "size", "lacking"))]
    data_dir = land(guid_responses=responses, submission_files=[*listings, listings[0]])
    assert to_multiset(drift.file_reconciliation(spark, data_dir)) == expected_multiset(
        ("ok", 1, 2, "ok"),
        ("md5", 1, 1, "md5_differs"),
        ("size", 1, 1, "size_differs"),
        ("spare", 0, 1, "unreferenced"),
        ("lacking", 1, 0, "unlisted"),
    )


def test_select_first_matching_manifests(spark, land):
    contents = {
        1: "nichd_btb é".encode("latin-1"),
        2: "genomics_sample,3",
        3: "GENOMICS_SUBJECT,2\nnote\nsee genomics_sample and nichd_btb",
    }
    data_dir = land(
        submission_files=[
            b.listing(n, f"f{n}", DATA_FILE, file_pos=-n) for n in (1, 2, 3, 4)
        ],
        stored_objects=[b.stored(f"f{n}", content) for n, content in contents.items()],
    )
    assert to_multiset(
        templates.select_first_matching_manifests(spark, data_dir)
    ) == expected_multiset(
        ("10", "genomics_sample", 3, "f3", 2), ("10", "nichd_btb", 3, "f3", 1)
    )


def test_collection_overlap(spark, land):
    donors = {"9": "A\nB\nB", "10": "B\nC\nD", "11": "a"}
    header = "genomics_sample\nsubjectkey\n"
    data_dir = land(
        submission_responses=b.make_submission_responses(
            *(b.submission(key, key) for key in donors)
        ),
        submission_files=[
            b.listing(int(key), key, DATA_FILE, submission_id=key) for key in donors
        ],
        stored_objects=[b.stored(key, header + rows) for key, rows in donors.items()],
    )
    assert to_multiset(
        inventory.collection_overlap(spark, data_dir)
    ) == expected_multiset(("10", "9", 3, 2, 1, 0.25))


def test_classify_file_formats(spark, land):
    paths = ["d.e/a.fastq.gz", ".gz", "a.zip", "a.GZ", "d.e/plain", None]
    data_dir = land(
        submission_files=[b.listing(n, path) for n, path in enumerate(paths)]
    )
    assert to_multiset(
        files.classify_file_formats(spark, data_dir)
    ) == expected_multiset(
        (0, "a.fastq.gz", "fastq.gz", "application/x-gzip"),
        (1, ".gz", "gz", "application/octet-stream"),
        (2, "a.zip", "zip", "application/zip"),
        (3, "a.GZ", "GZ", "application/octet-stream"),
        (4, "plain", None, "application/octet-stream"),
    )


def test_resolve_name_collisions(spark, land):
    listings = [
        b.listing(n, path) for n, path in enumerate(["a/x", "a/x", "b/x", "b/X", None])
    ]
    data_dir = land(
        submission_files=[*listings, listings[3], b.listing(9, "c/X", DATA_FILE)]
    )
    assert to_multiset(
        files.resolve_name_collisions(spark, data_dir)
    ) == expected_multiset(
        (0, "x", 3, True, f"{slug('a/x')}_x"),
        (1, "x", 3, True, f"{slug('a/x')}_x"),
        (2, "x", 3, True, f"{slug('b/x')}_x"),
        (3, "X", 1, False, "X"),
    )


@pytest.fixture
def mirrored(land):
    manifest = (
        "good\tAA\t5\ngood\t\t?\nmd5\taa\t6\nmd5\tbb\t5\nsize\taa\t6\nblank\t\t5\n"
    )
    manifest += "stray\tcc\t1\nstray\tcc\t2\nlost\taa\n"
    names = ("good", "md5", "size", "blank", "lost")
    listings = [b.listing(n, f"{POOL_PREFIX}/{name}") for n, name in enumerate(names)]
    return land(
        submission_responses=b.make_submission_responses(b.submission("10")),
        submission_files=[*listings, b.listing(9, "s3://Other/good")],
        stored_objects=[b.stored(f"{MIRROR_PREFIX}/.manifest", manifest)],
    )


def test_mirror_verification(spark, mirrored):
    assert to_multiset(files.mirror_verification(spark, mirrored)) == expected_multiset(
        ("1", 0, f"{MIRROR_PREFIX}/good", 2, "verified"),
        ("1", 1, f"{MIRROR_PREFIX}/md5", 2, "md5_differs"),
        ("1", 2, f"{MIRROR_PREFIX}/size", 1, "size_differs"),
        ("1", 3, f"{MIRROR_PREFIX}/blank", 1, "unverifiable"),
        ("1", 4, f"{MIRROR_PREFIX}/lost", 0, "absent"),
    )


def test_mirror_orphans(spark, mirrored):
    orphans = files.mirror_orphans(spark, mirrored)
    assert to_multiset(orphans) == expected_multiset(
        (f"{MIRROR_PREFIX}/stray", f"{MIRROR_PREFIX}/.manifest", 2, 2)
    )


def test_join_manifest_metadata(spark, land):
    path = f"{MIRROR_PREFIX}/a"
    samples = [
        b.sample("1", path, f"{POOL_PREFIX}/b"),
        b.sample("2", path, sample_id_biorepository="?"),
    ]
    data_dir = land(
        guid_responses=[
            b.samples(1, *samples),
            b.tissues(2, b.make_tissue("1"), b.make_tissue("2")),
        ],
        stored_objects=[
            b.stored(f"{MIRROR_PREFIX}/.manifest", "a\tBB\t9\na\tBB\t9\nb\t\tx\n")
        ],
    )
    assert to_multiset(
        files.join_manifest_metadata(spark, data_dir)
    ) == expected_multiset(
        (
            path,
            "BB",
            9,
            path,
            "aa",
            5,
            None,
            "100",
            "1",
            "G1",
            "S1",
            "cortex",
            "female",
        ),
        (path, "BB", 9, path, "aa", 5, None, "100", "2", "G1", "S1", None, None),
        (f"{MIRROR_PREFIX}/b", *[None] * 12),
    )


def test_storage_rollup(spark, land):
    listings = [
        b.listing(1, "a"),
        b.listing(2, "b", md5sum="AA", size="?"),
        b.listing(3, "c", None, md5sum=None, size="7"),
        b.listing(4, "d", submission_id="11", size=None),
        b.listing(5, "e", submission_id="not loaded"),
    ]
    responses = b.make_submission_responses(b.submission("10"), b.submission("11"))
    data_dir = land(submission_responses=responses, submission_files=listings)
    assert to_multiset(inventory.storage_rollup(spark, data_dir)) == expected_multiset(
        ("file_type", "1", "10", ASSOCIATED_FILE, 2, 1, 1, 5),
        ("file_type", "1", "10", None, 1, 0, 0, 7),
        ("file_type", "1", "11", ASSOCIATED_FILE, 1, 1, 1, 0),
        ("submission", "1", "10", None, 3, 1, 1, 12),
        ("submission", "1", "11", None, 1, 1, 1, 0),
        ("collection", "1", None, None, 4, 2, 1, 12),
        ("all", None, None, None, 4, 2, 1, 12),
    )


def test_duplicate_content(spark, land):
    listings = [
        b.listing(1, "a"),
        b.listing(2, "a"),
        b.listing(3, "B", md5sum="AA", submission_id="11"),
        b.listing(4, "c"),
        b.listing(5, "another size", size="6"),
        *(b.listing(n, f"empty {n}", size="0") for n in (6, 7)),
        *(b.listing(n, f"unknown {n}", md5sum=None) for n in (8, 9)),
    ]
    result = inventory.duplicate_content(spark, land(submission_files=listings))
    assert to_multiset(result) == expected_multiset(("aa", 5, 3, 2, "B", 10))


def test_catalog_coverage(spark, land):
    checksums = ["AA", "old", None, "aa"]
    entities = [
        b.make_entity(1, "a", "aa"),
        b.make_entity(2, "b", "old"),
        b.make_entity(3, "without a checksum"),
    ]
    data_dir = land(
        submission_responses=b.make_submission_responses(b.submission("10")),
        submission_files=[
            b.listing(n, "f", md5sum=md5) for n, md5 in enumerate(checksums)
        ],
        catalog_entities=[*entities, b.make_entity(2, "b", "Aa", version_number=2)],
    )
    assert to_multiset(catalog.catalog_coverage(spark, data_dir)) == expected_multiset(
        ("1", 4, 2, 0.5, 10)
    )


def test_withdrawn_catalog_files(spark, land):
    def make_record(*checksums: str) -> dict:
        return b.record(*(b.slot(n, "f", md5) for n, md5 in enumerate(checksums)))

    responses = [
        b.samples(1, make_record("aa", "BB"), at=1),
        b.samples(2, make_record("aa"), at=2),
        b.make_response(3, "{", 3, guid="G1", short_name=SAMPLE),
    ]
    entities = [
        b.make_entity(1, "a", "aa"),
        b.make_entity(2, "b", "Bb", notes=[("datasetid", "100")]),
    ]
    data_dir = land(
        guid_responses=responses,
        catalog_entities=[*entities, b.make_entity(3, "never seen", "cc")],
    )
    result = catalog.withdrawn_catalog_files(spark, data_dir)
    assert to_multiset(result) == expected_multiset((2, 1, "b", "bb", "100", b.day(1)))


def test_resolve_slug_names(spark, land):
    names = [f"{slug('a/x')}_x", "_" * 21 + "w_", "A" * 21 + "B_x", "A" * 22 + "x"]
    data_dir = land(
        catalog_entities=[b.make_entity(n, name) for n, name in enumerate(names)],
        submission_files=[b.listing(1, "a/x"), b.listing(2, "a/x")],
    )
    assert to_multiset(
        catalog.resolve_slug_names(spark, data_dir)
    ) == expected_multiset(
        (0, slug("a/x"), str(uuid.uuid3(uuid.NAMESPACE_URL, "a/x")), "x", "a/x"),
        (1, "_" * 21 + "w", "ffffffff-ffff-ffff-ffff-ffffffffffff", "", None),
    )


def test_catalog_folder_rollup(spark, land):
    folders = [
        b.folder(1, "p", entity_type="project"),
        b.folder(2, "a", 1),
        b.folder(3, "b", 2),
    ]
    invalid_folders = [
        b.folder(4, "orphan", 99),
        b.folder(5, "x", 6),
        b.folder(6, "y", 5),
    ]
    file_entities = [
        b.make_entity(10, "f", handle=1),
        b.make_entity(11, "g", handle=1, parent_id=3),
    ]
    file_entities += [
        b.make_entity(12, "lost", handle=9, parent_id=3),
        b.make_entity(13, "h", handle=1, parent_id=5),
    ]
    entities = [*folders, *invalid_folders, *file_entities]
    data_dir = land(
        catalog_entities=entities, catalog_handles=[b.make_file_handle(1, "aa")]
    )
    assert to_multiset(
        catalog.catalog_folder_rollup(spark, data_dir)
    ) == expected_multiset(
        (1, "p", 0, 0, 3, 10),
        (2, "p/a", 1, 1, 3, 10),
        (3, "p/a/b", 2, 2, 2, 5),
        (4, "orphan", 0, 0, 0, 0),
    )


def test_stable_file_ids_match_stdlib_uuid3(spark, land):
    paths = [f"{POOL_PREFIX}/é x.bam", "plain", "plain", None]
    listings = [
        *map(b.listing, range(4), paths),
        b.listing(9, "queued", status="Queued"),
    ]
    assert to_multiset(
        files.stable_file_ids(spark, land(submission_files=listings))
    ) == expected_multiset(
        *(
            (path, str(uuid.uuid3(uuid.NAMESPACE_URL, path)), slug(path))
            for path in paths[:2]
        )
    )


def test_join_samples_tissues_returns_all_matching_subjects_and_keeps_unmatched_files(
    spark, land
):
    unmatched_sample = b.sample("2", f"{POOL_PREFIX}/b", sample_id_biorepository="T9")
    responses = [
        b.samples(1, *[b.sample("1", f"{POOL_PREFIX}/a")] * 2, unmatched_sample),
        b.tissues(2, b.make_tissue("t")),
        b.subjects(
            3,
            b.make_subject("s1"),
            b.make_subject("s2", phenotype="case"),
            b.make_subject("s3", sex="M"),
        ),
    ]
    joined_df = specimens.join_samples_tissues(spark, land(guid_responses=responses))
    assert to_multiset(
        joined_df, "data_file", "nichd_btb02_id", "sex", "phenotype"
    ) == expected_multiset(
        (f"{POOL_PREFIX}/a", "t", "female", "control"),
        (f"{POOL_PREFIX}/a", "t", "female", "case"),
        (f"{POOL_PREFIX}/b", None, None, None),
    )


def test_annotation_drift_requires_records_to_agree_on_new_value(spark, land):
    records = [
        b.sample(n, f"{POOL_PREFIX}/a", site="new", sample_id_original=n) for n in "12"
    ]
    annotation_pairs = [("datasetid", "100"), ("site", "old"), ("subjectkey", "G1")]
    entities = [
        b.make_entity(10, "a", "AA", notes=annotation_pairs),
        b.make_entity(11, "b", "aa", notes=annotation_pairs[1:]),
    ]
    data_dir = land(guid_responses=[b.samples(1, *records)], catalog_entities=entities)
    assert to_multiset(annotate.annotation_drift(spark, data_dir)) == expected_multiset(
        (10, "site", "old", "new"), (10, "experiment_id", None, "600")
    )


def test_catalog_integrity_audit_reports_each_violation_type(spark, land):
    entities = [
        b.folder(2, "data"),
        b.make_entity(10, "sound", "AA", 1),
        b.make_entity(11, "lost", "aa", 9),
        b.make_entity(12, "wrong", "bb", 1),
        b.make_entity(13, "orphan", "aa", 1, parent_id=7),
    ]
    data_dir = land(
        catalog_entities=entities,
        catalog_handles=[b.make_file_handle(1, "aa"), b.make_file_handle(2, "cc")],
    )
    assert to_multiset(
        catalog.catalog_integrity_audit(spark, data_dir)
    ) == expected_multiset(
        ("no_handle", 11, 1, 9),
        ("md5_differs", 12, 1, 1),
        ("no_parent", 13, 1, 1),
        ("unused_handle", None, None, 2),
    )
