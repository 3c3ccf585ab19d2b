"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]

# Names that operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *("Row", "hits", "new_hits", "spans", "blob_id", "_right_blob_id_", "size", "a.b"),
    *("doc", "_rank", "rank", "weight", "position", "tree", "digest", "registers"),
)

# Fragments most likely to be tokenized incorrectly at a chunk boundary.
_EDGE_CASE_FRAGMENTS = [
    *(
        "word",
        "Word",
        "the",
        "ΣΑΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "\u1112\u1161\u11ab",
        "漢",
        "😀",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "\0",
        "à",
    ),
    *("'s", "'", "ll", "12", ".", "<|endoftext|>", "<|startoftext|>", "<|", "|>"),
]


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bcdfghklmn")
    return " ".join(
        f"u{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)

    def sample_fragment() -> str:
        return rng.choice(_EDGE_CASE_FRAGMENTS) * rng.choice([1] * 12 + [2, 40])

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(120)))
        for _ in range(count)
    ]


# Nulls, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS: Rows = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\x0b\x0c\r"),
    (None, "A text without an ID"),
    (None, None),
    (-4, "Said twice, É😀"),
    (-4, "Said twice, É😀"),
    (-4, "Another text with that ID"),
    (-5, generate_text(60_000, seed=-5)),
    (-6, "x" * 100_000),
]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a three-partition documents DataFrame that includes ``CONFLICTING_COLUMNS``."""
    docs_df = spark.createDataFrame(
        _table(rows), "doc_id bigint, text string"
    ).repartition(3)
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def with_conflicting_columns(rows: Rows) -> list[tuple]:
    """Append the extra column values that ``make_documents_df`` adds to each row."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def write_corpus(
    folder: Path, documents: Rows, benchmark: Rows = (), labels: list = ()
) -> str:
    """Write Parquet tables to ``folder`` and return its path. ``labels`` are (ID, toxic) pairs."""
    docs_table = _table(documents)
    for name in ("source", "lang", "n_chars", *CONFLICTING_COLUMNS):
        docs_table = docs_table.append_column(name, pa.repeat(name, len(docs_table)))
    tables = {
        "documents": docs_table,
        "benchmark": _table(benchmark).rename_columns(["item_id", "text"]),
        "labels": _table(labels, pa.int32()).rename_columns(["doc_id", "toxic"]),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def library(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


def encode_with_library(tokenizer_path: str, text: str | None) -> list[int]:
    return library(tokenizer_path).encode(text or "", add_special_tokens=False).ids


def _table(rows: list, value_type: pa.DataType = pa.string()) -> pa.Table:
    ids, values = ([row[i] for row in rows] for i in (0, 1))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(values, value_type)}
    )
