"""Output formats for jobs. Each function returns a writer for ``versions.publish``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Writer = Callable[[str], None]


def as_csv(
    rows: DataFrame, *, header: bool = True, quote_all: bool = False, gzip: bool = False
) -> Writer:
    """Return an RFC 4180 CSV writer that writes nulls as empty fields and preserves whitespace."""
    writer = rows.write.option("compression", "gzip") if gzip else rows.write
    return writer.options(
        header=header,
        quoteAll=quote_all,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv


def quoted_csv_writer(rows: DataFrame) -> Writer:
    """Return a CSV writer with a header and all fields quoted, so spreadsheets keep IDs as text."""
    return as_csv(rows, quote_all=True)


def as_json(rows: DataFrame) -> Writer:
    """Return a JSON Lines writer that keeps null fields."""
    return rows.write.option("ignoreNullFields", False).json


def text_writer(rows: DataFrame, *split_by: str) -> Writer:
    """Return a text writer for the single non-partition column, partitioned by ``split_by``."""
    return rows.write.partitionBy(*split_by).text


def as_table(rows: DataFrame, *split_by: str) -> Writer:
    """Return a Parquet writer, partitioned by the given columns."""
    return rows.write.partitionBy(*split_by).parquet


def zstd_table_writer(rows: DataFrame, *split_by: str) -> Writer:
    """Return a Parquet writer using Zstandard, which unlike Snappy compresses checksums and IDs."""
    return rows.write.option("compression", "zstd").partitionBy(*split_by).parquet
