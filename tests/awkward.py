"""Edge-case archive and catalog test data. All of it, including malformed text, is synthetic."""

from __future__ import annotations

import json

from cohortkeep.terms import DATA_FILE, SAMPLE, SUBJECT, SUMMARY, TISSUE
from tests import builders as b
from tests.builders import MIRROR_PREFIX, POOL_PREFIX

HUGE_NUMBER = "999999999999999999"


def guid_responses() -> list[dict]:
    metadata = {
        "organism": "Homo Sapiens",
        "site": "Marrowick",
        "data_file1_type": "BAM",
    }
    original = b.sample(
        "1", f"{POOL_PREFIX}/a/reads.bam", f"{POOL_PREFIX}/a//é %20.gz]", **metadata
    )
    resubmitted = b.sample(
        "2", f"{POOL_PREFIX}/a/reads.bam", f"{POOL_PREFIX}/a//é %20.gz]", **metadata
    )
    resubmitted["dataElement"].reverse()
    edge_case_sample = b.sample(
        "3",
        {
            "name": "DATA_FILE1",
            "value": f"{POOL_PREFIX}/bare.bam",
            "md5sum": "zz",
            "size": "1",
        },
        {"name": "DATA_FILE2", "value": "nan"},
        {"name": "DATA_FILE3", "value": None},
        {
            "name": "DATA_FILE4",
            "value": f"<![CDATA[{POOL_PREFIX}/unclosed",
            "md5sum": "BB",
        },
        {"name": "DATA_FILE_LOCATION", "value": "<![CDATA[elsewhere]]>"},
        {"name": "site", "value": None},
        {"name": None, "value": "nameless"},
        {"name": "Lab.`Note` ${x}", "value": 'one,\r\n"two" '},
        {"name": "SIZE", "value": "large"},
        b.slot(12, "ftp://files.example/x.zip", size="-1"),
        b.slot(13, "", size="1" * 19),
        site="GR-1",
        sample_id_biorepository="t1",
        collections=(10, "002", 1, "x"),
        links=[
            b.link("DATA_FILE", "s3://Archive_Central_1/submission_011/x"),
            b.link("data_file", "s3://Archive_Central_4/9/y"),
            b.link("data_file", "s3://Archive_Central_5/submission_12/z"),
            b.link("data_file", None),
            b.link("Experiment_ID", "e?id=600=7"),
            b.link("experiment_id", "e?id=601"),
            None,
        ],
    )
    shared_dir_uri = "s3://Archive_Central_2/archive_data/DataSubmissions/b.fastq.gz"
    last_age_block = [
        b.sample(
            "4",
            shared_dir_uri,
            f"{POOL_PREFIX}/b.zip",
            dataset=None,
            experiment_id="675",
        ),
        b.sample(
            None,
            b.slot(1, f"{POOL_PREFIX}/c/", "CC", HUGE_NUMBER),
            guid=None,
            src_subject_id=None,
        ),
        {"links": None, "dataElement": None},
        None,
    ]
    withdrawn = b.sample("9", b.slot(1, f"{POOL_PREFIX}/z", "EE"))
    body = b.document(
        [original, original, resubmitted, edge_case_sample], None, last_age_block
    )
    current_response = b.make_response(3, body, 20, guid="G1", short_name=SAMPLE)
    legacy_subject = b.make_subject("50", sex=None, gender="F")
    subjects_body = b.document(
        [b.make_subject("92027"), legacy_subject, b.make_subject("51", collections=())],
        [
            b.make_subject("51", collections=(), race=None),
            b.make_subject(None, sex="f", race="Other"),
        ],
    )
    patient_fields = {"biorepository": "Bank", "patient_id_biorepository": "P1"}
    summary = {
        "dataStructures": [
            {"shortName": 5, "rowCount": "3"},
            {"rowCount": 2.5},
            None,
            "x",
        ],
        "consent": "unknown",
    }

    def build_response(
        response_id: int, guid: str, payload, short_name=SAMPLE, **kwargs
    ) -> dict:
        return b.make_response(
            response_id, payload, guid=guid, short_name=short_name, **kwargs
        )

    return [
        b.samples(
            1, b.sample("1", f"{POOL_PREFIX}/a/reads.bam", site="old"), withdrawn
        ),
        build_response(2, "G1", body[:-9], at=2),
        current_response,
        current_response,
        build_response(4, "G1", "<html>Busy</html>", at=21, status=503),
        b.samples(
            5,
            b.sample("5", f"{POOL_PREFIX}/d/reads.bam", sample_id_biorepository="X9Y9"),
            page=3,
        ),
        build_response(
            6, "G1", json.dumps(json.loads(subjects_body), indent=1), SUBJECT
        ),
        b.tissues(
            7,
            b.make_tissue("70"),
            b.make_tissue("70"),
            b.make_tissue("71", sample_id_original="T😀"),
        ),
        b.tissues(
            8, b.make_tissue("72", guid=None, src_subject_id=None), page=2, at=16
        ),
        b.samples(9, b.sample("6", f"{POOL_PREFIX}/gone.bam", guid="G2"), guid="G2"),
        build_response(10, "G2", b.document([]) + " trailing", at=16),
        b.subjects(11, b.make_subject("52", guid="G2", **patient_fields), guid="G2"),
        build_response(12, "G2", None, TISSUE, status=None),
        build_response(13, "G3", b.document(successor="G4")),
        build_response(14, "G4", b.document(successor="G0")),
        b.subjects(
            15, b.make_subject("53", guid="G4", **patient_fields), guid="G4", at=2
        ),
        build_response(16, "C1", b.document(successor="C2")),
        build_response(17, "C2", b.document(successor="C1")),
        build_response(18, "C3", b.document(successor="C1")),
        build_response(19, "C3", None, SUBJECT),
        build_response(20, "C3", "[]", TISSUE),
        build_response(21, "G1", summary, SUMMARY),
        build_response(
            22,
            "G2",
            {"dataStructures": [{"rowCount": 4}], "consent": {"level": "a"}},
            SUMMARY,
        ),
        build_response(23, "G3", {"dataStructures": {"rowCount": 4}}, SUMMARY),
        build_response(24, "G4", "null", SUMMARY),
    ]


def experiment_responses() -> list[dict]:
    sequencers = [
        {"vendorName": "Illumina", "value": name} for name in ("MiSeq", "HiSeq 4000")
    ]
    additional_info = {
        "equipment": {"equipmentName": sequencers},
        "analysisSoftware": {"software": [None, {"value": "Caller"}, {}]},
        "checks": {"passed": True, "none": None, "empty": {}, "depth": {"fold": 30}},
    }
    protocols = {"extractionProtocols": {"protocolName": []}}
    return [
        b.make_experiment_response(1, "600", "Whole genome sequencing"),
        b.make_experiment_response(
            2, "600", "Exome sequencing", at=18, additionalinformation=additional_info
        ),
        b.make_experiment_response(3, "675", None, extraction=protocols),
        b.make_experiment_response(4, "601", "Something new"),
        b.make_response(5, {"omicsOrFMRIOrEEG": {}}, experiment_id="602"),
        b.make_response(6, '{"omicsOrFMRIOrEEG": {"sec', experiment_id="603"),
        b.make_response(7, None, status=404, experiment_id="604"),
    ]


def submission_responses() -> list[dict]:
    listed_submissions = [
        *map(b.submission, ("10", "10", "11", "12", "13", "15", None)),
        None,
    ]
    listed_submissions.append(b.submission("14", status="upload completed"))
    extra_fields = {
        "dataset_created_date": "2024-03-05T14:14:24.006-0500",
        "dataset_modified_date": "2024-02-30T10:00:00.000-0500",
        "unknown_field": [1, None],
    }

    def build_response(
        response_id: int, endpoint: str, request_key: str, body, **kwargs
    ) -> dict:
        return b.make_response(
            response_id, body, endpoint=endpoint, request_key=request_key, **kwargs
        )

    return [
        build_response(1, "collection", "1", listed_submissions, at=3),
        build_response(2, "collection", "002", b.submission("11", "002")),
        build_response(3, "collection", "3", []),
        build_response(4, "submission", "10", b.submission("10", **extra_fields), at=4),
        build_response(
            5, "submission", "10", b.submission("10", status="Uploading"), at=3.5
        ),
        build_response(6, "submission", "11", [b.submission("11")]),
        build_response(7, "submission", "12", b.submission("12")),
        build_response(8, "submission", "13", b.submission("13")),
        build_response(9, "submission", "13", '{"submission_id": "13"', at=2),
        build_response(10, "submission", "15", None, status=500),
    ]


SAMPLE_SHEET = (
    "\N{BYTE ORDER MARK}genomics_sample,03,,\r\n\r\n"
    "site,subjectkey,,experiment_id,src_subject_id,sample_id_original,site,Site,comments_misc\r\n"
    'old,G1,x,600,007,S1,second,upper,"a,""b""\r\nc\\"\r\n'
    "nan,G2\r\n"
    '"",G1,,600,7,nan,,,,beyond\r\n'
    ',"G%\n9",,600,007,S1,,,'
)


def build_files_and_objects() -> tuple[list[dict], list[dict]]:
    templates = {
        ("10", "latin"): "genomics_sample,03\nsubjectkey\né".encode("latin-1"),
        ("10", "samples"): SAMPLE_SHEET,
        ("10", "later"): "genomics_sample,03\nsubjectkey\nG8\n",
        (
            "10",
            "tissues",
        ): "nichd_btb,02\nsubjectkey,brain_region\nG1,genomics_subject\n",
        (
            "11",
            "subjects",
        ): "genomics_subject,02\ngender,subjectkey\nF,G1\nM,G3\nM,G3\n",
        ("11", "empty"): "",
        ("11", "null"): None,
        ("12", "keyless"): "genomics_sample,03\nsite\n",
        ("12", "unused"): "genomics_subject,02\nsubjectkey\n",
    }
    objects = [
        b.stored(f"{POOL_PREFIX}/{name}.csv", text)
        for (_, name), text in templates.items()
    ]
    files = [
        b.listing(
            file_id, f"{POOL_PREFIX}/{name}.csv", DATA_FILE, submission_id=submission_id
        )
        for file_id, (submission_id, name) in enumerate(templates, 1)
    ]
    checksums = (
        "reads.bam\tAA\t5\r\n\r\nreads.bam\t\tn/a\nshort\t1\n.gz\tbb\t5\na\tb\tc\td"
    )
    objects += [
        b.stored(f"{MIRROR_PREFIX}/a/.manifest", checksums),
        b.stored(f"{MIRROR_PREFIX}/_empty.manifest", ""),
        b.stored(f"{POOL_PREFIX}/x.manifest", checksums),
        b.stored(f"{POOL_PREFIX}/a/reads.bam", b"\xff"),
    ]
    files += [
        b.listing(20, f"{POOL_PREFIX}/a/reads.bam"),
        b.listing(20, f"{POOL_PREFIX}/a/reads.bam"),
        b.listing(21, f"{POOL_PREFIX}/a/reads.bam", md5sum=None, size="6"),
        b.listing(22, f"{POOL_PREFIX}/d/reads.bam", md5sum="AA", submission_id="11"),
        b.listing(
            23, f"{POOL_PREFIX}/a/.gz", created_date="2024-02-30T10:00:00.000-0500"
        ),
        b.listing(24, "ftp://files.example/x..zip", size="n/a"),
        b.listing(25, None),
        b.listing(26, "s3://Lab_Share/a.b/c.", None, size=""),
        b.listing(27, f"{POOL_PREFIX}/pending.bam", status="complete"),
        b.listing(28, f"{POOL_PREFIX}/absent.csv", DATA_FILE),
        b.listing(29, "s3://Archive_Pool/", "Submission Ticket"),
        *(
            b.listing(n, f"{POOL_PREFIX}/big{n}", md5sum="dd", size=HUGE_NUMBER)
            for n in range(30, 41)
        ),
    ]
    return files, objects


def catalog_entities() -> list[dict]:
    stale_annotations = [
        ("datasetid", "100"),
        ("site", "old"),
        ("subjectkey", "G1"),
        ("submission_id", "9"),
    ]
    return [
        b.folder(1, "study", entity_type="project"),
        b.folder(2, "archive_data", 1),
        b.folder(3, "a/b", 2),
        b.folder(4, "loop", 5),
        b.folder(5, "pool", 4),
        b.folder(6, "orphan", 999),
        b.folder(7, "under a file", 10),
        b.make_entity(10, "known.bam", "AA", 100, stale_annotations),
        b.make_entity(11, "twice.bam", "bb", 101, [("group", "g")]),
        b.make_entity(
            11,
            "twice.bam",
            "cc",
            102,
            [("group", "g"), ("group", None)],
            version_number=2,
        ),
        b.make_entity(
            12, "twice.bam", "aa", 100, [("fileFormat", "vcf"), (None, "nameless")]
        ),
        b.make_entity(
            13, "lost.bam", "ee", 555, [("grant", "GR-1"), ("datasetid", "101")]
        ),
        b.make_entity(14, "_Zv3TPk4NyWbkDi0WZ-9cg_x.bam", None, None, parent_id=3),
    ]


def upload_manifest() -> list[dict]:
    return [
        b.line(1, "known.bam", "Aa", site="GR-1"),
        b.line(2, "new.gz", "ff", size="big", file_format=""),
        b.line(3, "new.gz", "FF", file_format="", queued_at=b.day(0)),
        b.line(4, "x", "bb", file_name="twice.bam"),
        b.line(5, "lost.bam", "ee", expected_handle_id=1),
        b.line(6, "clash", "ff", site="GR-1"),
        b.line(7, "clash", "ff"),
        b.line(8, "wrong", "aa", expected_handle_id=101),
        b.line(9, "new.gz", None),
        b.line(10, "x", "aa", parent_id=None),
        b.line(11, "x", "aa", data_file=f"{POOL_PREFIX}/x"),
        b.line(12, "x", "aa", data_file=None),
    ]


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def tables() -> dict[str, list[dict]]:
    files, objects = build_files_and_objects()
    return {
        "guid_responses": guid_responses(),
        "experiment_responses": experiment_responses(),
        "submission_responses": submission_responses(),
        "submission_files": files,
        "stored_objects": objects,
        "catalog_entities": catalog_entities(),
        "catalog_handles": [
            b.make_file_handle(100, "aa", 2**63 - 1),
            b.make_file_handle(101, "other"),
            b.make_file_handle(102, None, None),
            b.make_file_handle(103, "unused"),
        ],
        "upload_manifest": upload_manifest(),
        "sample_sheet": _rows(
            "line_id subjectkey experiment_id sample_id_original sample_description "
            "data_file1 data_file1_type data_file4_type",
            (1, "G1", "600", "S1", "cortex", "a.bam", "BAM", "BAM"),
            (2, None, "600", "Total Unique", "cortex ", "nan", "FASTQ", "nan"),
            (3, "GUID_REFERENCE01", "601", "S1", "cortex", "b", "", None),
            (4, "G1", "nan", "S1", None, None, "BAM", None),
            (5, "G1", "600", "", "", "c", None, "vcf"),
        ),
        "labs": _rows(
            "pos grant_id name collection_id",
            (2, "GR-1", "Alpha", "1"),
            (1, "GR-1", "Beta", "1"),
            (3, "GR-1", None, None),
            (4, None, "Nobody's", "9"),
            (5, "old", None, None),
        ),
        "dataset_map": _rows(
            "pos submission_id experiment_id dataset_id short_name",
            (1, None, "600", "100", SAMPLE),
            (2, None, "600", "100", SAMPLE),
            (3, "10", None, "100", SAMPLE),
            (4, "11", "600", None, SAMPLE),
            (5, "12", "600", "101", TISSUE),
            (6, "12", "600", "102", SAMPLE),
        ),
        "dataset_tracking": _rows(
            "submission_id experiment_id datasetid",
            (None, "600", "100"),
            (None, "600", "100"),
            ("10", None, "100"),
        ),
    }
