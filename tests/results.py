"""Helpers for reading query results and output files into values that tests can compare."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortkeep import equivalent_sql
from cohortkeep.sources.schemas import TABLE_SCHEMAS
from cohortkeep.sources.versions import get_published_path


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return a multiset of row tuples, using the given columns or all columns by default."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(list(columns)) if columns else table
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def expected_multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with the output of ``to_multiset``."""
    return Counter(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def query_reference_relation(data_dir: str, relation: str, **filters: str) -> pa.Table:
    """Query a relation from the reference SQL, with optional per-table filter predicates."""
    return run_reference_sql(
        data_dir, equivalent_sql.build_statement(relation), **filters
    )


def run_reference_sql(data_dir: str, statement: str, **filters: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            predicate = filters.get(name, "true")
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}' WHERE {predicate}")
        return connection.sql(statement).to_arrow_table()


def _list_part_files(output_dir: str, name: str) -> list[Path]:
    return sorted(
        Path(get_published_path(SparkSession.active(), output_dir, name)).rglob(
            "part-*"
        )
    )


def read_published_lines(output_dir: str, name: str) -> list[str]:
    texts = (
        part_file.read_text(encoding="utf-8")
        for part_file in _list_part_files(output_dir, name)
    )
    return [line for text in texts for line in text.split("\n") if line]


def read_published_csv(output_dir: str, name: str) -> list[dict]:
    """Read a published CSV output with Python's ``csv`` module."""
    rows = []
    for part_file in _list_part_files(output_dir, name):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def read_published_table(output_dir: str, name: str) -> DataFrame:
    spark = SparkSession.active()
    return spark.read.parquet(get_published_path(spark, output_dir, name))
