"""Reading a file in parallel byte ranges must return the same rows as reading it whole.

The test data is synthetic, and some of it is deliberately malformed.
"""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest

from cohortkeep.operators.checksums import LINES_PER_CHUNK
from cohortkeep.plans.files import scan_checksum_manifests
from cohortkeep.plans.templates import scan_template_csv, template_validation
from cohortkeep.sources import byte_ranges
from cohortkeep.sources.pieces import list_files, plan_chunks, read_chunks
from cohortkeep.terms import DATA_FILE
from cohortkeep.tuning import CHUNK_BYTES
from tests import builders as b
from tests.costs import measure_max_task_share
from tests.results import to_multiset, query_reference_relation, read_published_table

BOM = "\ufeff"
CELL_FRAGMENTS = [
    "a",
    "é",
    "😀",
    BOM,
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\n\n",
    "\r\n",
    "#",
    "null",
]


def generate_random_rows(count: int, seed: int = 0) -> list[list[str]]:
    rng = random.Random(seed)

    def generate_cell() -> str:
        return "".join(rng.choices(CELL_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 3, 60])))

    return [
        [str(row_index), generate_cell(), generate_cell()] for row_index in range(count)
    ]


def to_csv_text(*rows: list[str], line_end: str = "\n") -> str:
    csv.writer(buffer := io.StringIO(), lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_utf8_validation_is_independent_of_range_boundaries(tmp_path):
    rng = random.Random(1)
    fragments = [
        *(char.encode() for char in "aaé€😀" * 6),
        b"\x80",
        b"\xc3",
        b"\xf0\x9f",
        b"\xff",
    ]
    for _ in range(500):
        content = b"".join(rng.choices(fragments, k=12))
        root, size = write_files(tmp_path, {"file": content}), len(content)
        file_info = {"root": root, "path": "/file", "size": size}
        ranges = [
            file_info | {"start": offset, "end": min(offset + 8, size)}
            for offset in range(0, size, 8)
        ]
        batches = byte_ranges.with_survey(
            [pa.RecordBatch.from_pylist(ranges)], quoted=False
        )
        is_valid = content.decode(errors="ignore").encode() == content
        assert all(batch["is_utf8"][0].as_py() for batch in batches) == is_valid


@pytest.mark.parametrize("piece_bytes", [8, 61])
def test_chunks_align_to_record_boundaries_and_track_record_offsets(
    tuned, tmp_path, piece_bytes
):
    rows = generate_random_rows(60)
    lines = (
        to_csv_text(row, line_end="\r\n" if n % 2 else "\n\n\r\n")
        for n, row in enumerate(rows)
    )
    text = "\n" + "".join(lines).removesuffix("\r\n")
    files_df = list_files(
        tuned({CHUNK_BYTES: piece_bytes}), write_files(tmp_path, {"a": BOM + text})
    )
    chunks = sorted(
        read_chunks(plan_chunks(files_df, quoted=True)).collect(),
        key=lambda chunk: chunk.start,
    )
    assert len(chunks) > 30 and "".join(chunk.text for chunk in chunks) == text
    for chunk in chunks:
        chunk_rows = list(filter(None, csv.reader(io.StringIO(chunk.text, newline=""))))
        assert chunk_rows == rows[chunk.records_before :][: len(chunk_rows)]


def test_large_hidden_manifest_is_split_across_tasks_and_preserves_line_numbers(
    tuned, land, tmp_path, out
):
    spark = tuned({CHUNK_BYTES: 5000})
    rng = random.Random(3)
    line_formats = [
        "{}\taa\t5\n",
        '"é{}\t\tx\r\n',
        BOM + "{}\tbb\t7\n",
        "{}\tshort\n",
        "\n",
        "\r\n",
    ]
    large_manifest = "".join(
        rng.choice(line_formats).format(n) for n in range(12 * LINES_PER_CHUNK)
    )
    contents_by_path = {
        "_a/.manifest": f"{BOM}{large_manifest}last\tcc\t1",
        "b/late fault.manifest": large_manifest[:20_000].encode() + b"\xff",
        "b/small.manifest": "a\taa\t1\n",
        "b/empty.manifest": "",
    }
    data_dir = land(
        stored_objects=[
            b.stored(f"s3://Study_Mirror/{k}", v) for k, v in contents_by_path.items()
        ]
    )
    expected = to_multiset(
        query_reference_relation(data_dir, "scan_checksum_manifests")
    )
    for folder in (None, write_files(tmp_path / "mirror", contents_by_path)):
        entries_df = scan_checksum_manifests(spark, data_dir, out, folder=folder)
        assert (
            to_multiset(entries_df) == expected
            and measure_max_task_share(entries_df) < 0.3
        )
        rejected = read_published_table(out, "rejected_lines").collect()
        assert {row.line for row in rejected} == {
            f"{row.line_no - 1}\tshort" for row in rejected
        }
        assert len(rejected) == large_manifest.count("short")


def test_template_file_is_parsed_in_byte_ranges_with_shared_header(
    tuned, land, tmp_path, out
):
    spark = tuned({CHUNK_BYTES: 40})
    title_row = ["nichd_btb", "02", "x" * 90]
    contents_by_path = {
        "submission_1/a.csv": "\n"
        + to_csv_text(
            title_row, ["no", "subjectkey", "a\nb"], *generate_random_rows(99)
        ),
        "submission_2/long.csv": to_csv_text(
            ["x"], ["b", "b"], *generate_random_rows(40), line_end="\r\n"
        ),
        "submission_3/stray.csv": to_csv_text(title_row, ["a", "b"])
        + '5" disk,x\n' * 21,
        "submission_4/small.csv": to_csv_text(["nichd_btb"], ["subjectkey"], ["G1"]),
        "submission_5/title.csv": to_csv_text(title_row),
        "submission_6/fault.csv": to_csv_text(
            title_row, ["a"], *generate_random_rows(9)
        ).encode()
        + b"\xff",
        "submission_7/fault.csv": b"\xff",
        "submission_8/empty.csv": "",
    }
    listings = [
        b.listing(n, path, DATA_FILE, submission_id=str(n))
        for n, path in enumerate(contents_by_path, 1)
    ]
    data_dir = land(
        submission_files=listings,
        stored_objects=[b.stored(*item) for item in contents_by_path.items()],
    )
    folder = write_files(tmp_path / "sheets", contents_by_path)
    for job in (template_validation, scan_template_csv):
        expected = query_reference_relation(data_dir, job.__name__).drop_columns(
            "file_id"
        )
        assert to_multiset(
            job(spark, "unused", out, folder=folder).drop("file_id")
        ) == to_multiset(expected)
    rejected = to_multiset(
        read_published_table(out, "rejected_files"), "submission_id", "reason"
    )
    assert rejected == {("6", "not_utf8"): 1, ("7", "not_utf8"): 1}
