"""Builders for small test inputs. All donors, labs and paths in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkeep.sources.schemas import TABLE_SCHEMAS
from cohortkeep.terms import ASSOCIATED_FILE, SAMPLE, SUBJECT, TISSUE

POOL_PREFIX = "s3://Archive_Pool/submission_10"
MIRROR_PREFIX = "s3://Study_Mirror/collection_1/submission_10"


def day(day_of_month: float) -> datetime:
    """Return midnight UTC on the given day of January 2025, plus any fractional day."""
    return datetime(2024, 12, 31, tzinfo=UTC) + timedelta(days=day_of_month)


@cache
def _schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and an empty one to any other without files."""
    for name in TABLE_SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_files = len(list(table_dir.iterdir()))
        if name in tables or not n_files:
            arrow_table = pa.Table.from_pylist(tables.get(name, []), _schema(name))
            pq.write_table(arrow_table, table_dir / f"part-{n_files}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def link(rel: str | None, href: str | None) -> dict:
    return {"rel": rel, "href": href}


def slot(
    slot_number: int, uri: str, md5: str | None = "aa", size: str | None = "5"
) -> dict:
    cdata = f"<![CDATA[{uri}]]>"
    return {
        "name": f"DATA_FILE{slot_number}",
        "value": cdata,
        "md5sum": md5,
        "size": size,
    }


def record(
    *elements: dict | None, collections=(1,), links=(), dataset=100, **values
) -> dict:
    """Build a record with one data element per item in ``values``, followed by ``elements``."""
    keyword_elements = [
        {"name": name.upper(), "value": value} for name, value in values.items()
    ]
    collection_links = [
        link("collection", f"https://archive.example/c?id={c}") for c in collections
    ]
    return {
        "datasetId": dataset,
        "rowNumber": 7,
        "links": {"link": [*collection_links, *links]},
        "dataElement": [*keyword_elements, *elements],
    }


def sample(record_id: str | None, *files: str | dict, guid="G1", **values) -> dict:
    """Build a sample record for tissue T1. Each file is a URI or a complete data element."""
    elements = [slot(n, f) if isinstance(f, str) else f for n, f in enumerate(files, 1)]
    defaults = {
        "links": [link("data_file", uri) for uri in files if isinstance(uri, str)],
        "genomics_sample03_id": record_id,
        "subjectkey": guid,
        "src_subject_id": "007",
        "experiment_id": "600",
        "sample_id_original": "S1",
        "sample_id_biorepository": "T1",
    }
    return record(*elements, **defaults | values)


def make_subject(record_id: str | None, guid="G1", **values) -> dict:
    defaults = {
        "subjectkey": guid,
        "src_subject_id": "007",
        "sex": "F",
        "phenotype": "control",
    }
    return record(genomics_subject02_id=record_id, **defaults | values)


def make_tissue(record_id: str | None, guid="G1", **values) -> dict:
    defaults = {
        "subjectkey": guid,
        "src_subject_id": "007",
        "sex": "F",
        "sample_id_original": "T1",
    }
    return record(
        nichd_btb02_id=record_id, **defaults | {"brain_region": "cortex"} | values
    )


def document(*age_blocks: list | None, successor: str | None = None) -> str:
    ages = [
        {"value": 30 + n, "dataStructureRow": rows} for n, rows in enumerate(age_blocks)
    ]
    return json.dumps({"currentGUID": successor, "age": ages}, ensure_ascii=False)


def make_response(
    response_id: int, body, at: float = 1, status: int | None = 200, **request
) -> dict:
    """Build a raw response row for any endpoint. A non-string, non-null body is JSON-encoded."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {
        "response_id": response_id,
        "fetched_at": day(at),
        "http_status": status,
    }
    return metadata | {"body": body_text, "page": 1} | request


def samples(response_id: int, *records: dict, guid="G1", **kwargs) -> dict:
    return make_response(
        response_id, document(list(records)), guid=guid, short_name=SAMPLE, **kwargs
    )


def subjects(response_id: int, *records: dict, guid="G1", **kwargs) -> dict:
    return make_response(
        response_id, document(list(records)), guid=guid, short_name=SUBJECT, **kwargs
    )


def tissues(response_id: int, *records: dict, guid="G1", **kwargs) -> dict:
    return make_response(
        response_id, document(list(records)), guid=guid, short_name=TISSUE, **kwargs
    )


def make_experiment_response(
    response_id: int, experiment_id: str, subtype: str | None, at=1, **sections
) -> dict:
    sections["experimentparameters"] = {"technology": {"applicationSubType": subtype}}
    body = {"omicsOrFMRIOrEEG": {"sections": sections}}
    return make_response(response_id, body, at, experiment_id=experiment_id)


def submission(
    submission_id: str | None, collection="1", status="Upload Completed", **more
) -> dict:
    collection_info = {"id": collection, "title": "A cohort"}
    return {
        "collection": collection_info,
        "submission_id": submission_id,
        "submission_status": status,
    } | more


def make_submission_responses(*submissions: dict) -> list[dict]:
    """Build the collection and submission endpoint responses for the given submissions."""
    return [
        make_response(
            response_id, list(submissions), endpoint=endpoint, request_key="all"
        )
        for response_id, endpoint in enumerate(("collection", "submission"))
    ]


def listing(file_id: int, path: str | None, file_type=ASSOCIATED_FILE, **more) -> dict:
    return {
        "file_id": file_id,
        "submission_id": "10",
        "file_pos": file_id,
        "file_type": file_type,
        "file_remote_path": path,
        "status": "Complete",
        "md5sum": "aa",
        "size": "5",
        "created_date": "2024-03-05T22:14:24.006-0500",
    } | more


def stored(uri: str, content: str | bytes | None) -> dict:
    content_bytes = content.encode() if isinstance(content, str) else content
    return {"uri": uri, "last_modified": day(1), "content": content_bytes}


def make_entity(
    entity_id: int, name: str, md5=None, handle=None, notes=None, **more
) -> dict:
    """Build version 1 of a file entity in folder 2. ``notes`` holds (name, value) annotations."""
    return {
        "entity_id": entity_id,
        "version_number": 1,
        "entity_type": "file",
        "parent_id": 2,
        "name": name,
        "md5": md5,
        "handle_id": handle,
        "modified_at": day(1),
        "annotations": notes
        and [{"name": key, "value": value} for key, value in notes],
    } | more


def folder(entity_id: int, name: str, parent_id: int | None = None, **more) -> dict:
    return make_entity(
        entity_id, name, parent_id=parent_id, **{"entity_type": "folder"} | more
    )


def make_file_handle(handle_id: int, md5: str | None, size: int | None = 5) -> dict:
    defaults = {
        "concrete_type": "S3FileHandle",
        "file_name": "f",
        "bucket_name": "Study_Mirror",
    }
    return defaults | {"handle_id": handle_id, "content_md5": md5, "content_size": size}


def line(line_id: int, name: str, md5: str | None, **more) -> dict:
    """Build a manifest line that registers a mirrored file in folder 2."""
    defaults = {
        "parent_id": 2,
        "data_file": f"{MIRROR_PREFIX}/{name}",
        "queued_at": day(line_id),
    }
    return defaults | {"line_id": line_id, "md5": md5, "size": "5"} | more
