"""Flatten experiment documents into a harmonized table or into leaf values keyed by dotted path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    try_parse_json,
    try_variant_get,
)

from cohortkeep.functions.columns import ColumnLike
from cohortkeep.functions.formats import to_json_string, quote_json_numbers
from cohortkeep.functions.text import recode, lookup_term
from cohortkeep.settings import Settings
from cohortkeep.sources.scratch import materialize

_SECTIONS_PATH = "omicsOrFMRIOrEEG.sections"
# Number of nesting levels flattened in each pass over the data.
_LEVELS_PER_PASS = 6


def _join_entries_sql(
    array_column: str, label_field: str = "vendorName", separator: str = " "
) -> str:
    """Build SQL that joins an array of labelled values into one string, skipping nulls."""
    entry_sql = f"concat_ws('{separator}', e.{label_field}, e.value)"
    is_populated_sql = f"coalesce(e.{label_field}, e.value) IS NOT NULL"
    return f"array_join(transform({array_column}, e -> if({is_populated_sql}, {entry_sql}, NULL)), ',')"


def collapse_sections(documents: DataFrame) -> DataFrame:
    """Flatten each experiment to one row of strings, joining array entries with commas in order."""
    protocols_path = "processing.processingProtocols.processingProtocol"
    return (
        documents.filter(f"document.{_SECTIONS_PATH} IS NOT NULL")
        .select("experiment_id", f"document.{_SECTIONS_PATH}.*")
        .selectExpr(
            "experiment_id",
            _join_entries_sql("additionalinformation.analysisSoftware.software")
            + " analysis_software_name",
            _join_entries_sql("additionalinformation.equipment.equipmentName")
            + " equipment_name",
            "experimentparameters.molecule.moleculeName molecule_name",
            "experimentparameters.platform.platformName platform_name",
            "experimentparameters.platform.platformSubType platform_sub_type",
            "experimentparameters.platform.vendorName vendor_name",
            "experimentparameters.technology.applicationName application_name",
            "experimentparameters.technology.applicationSubType application_sub_type",
            "array_join(extraction.extractionProtocols.protocolName, ',') extraction_protocol_name",
            _join_entries_sql("extraction.extractionKits.extractionKit")
            + " extraction_kit",
            _join_entries_sql("processing.processingKits.processingKit")
            + " processing_kit",
            _join_entries_sql(protocols_path, "technologyName", ": ")
            + " processing_protocol",
        )
    )


def harmonize_experiments(documents: DataFrame, settings: Settings) -> DataFrame:
    """Flatten experiments and add ``platform`` and ``assay``, mapped to the catalog vocabulary."""
    assay = coalesce(
        lookup_term("experiment_id", settings.assay_overrides),
        recode("application_sub_type", settings.assays),
    )
    return collapse_sections(documents).withColumns(
        {"platform": recode("equipment_name", settings.platforms), "assay": assay}
    )


def extract_section_leaves(responses: DataFrame) -> DataFrame:
    """Return one row per non-object value under ``sections``, at any key or depth.

    Parsing loses a number's original formatting, so each body is traversed alongside a copy with
    all numbers quoted (``twin``). The original gives each leaf's type and the copy gives its text.
    """

    def parse_sections(body: ColumnLike) -> Column:
        return try_variant_get(try_parse_json(body), f"$.{_SECTIONS_PATH}", "variant")

    is_object_sql = "try_cast(node AS map<string, variant>) IS NOT NULL"
    nodes = responses.select(
        "experiment_id",
        expr("cast(array() AS array<string>) AS keys"),
        parse_sections("body").alias("node"),
        parse_sections(quote_json_numbers("body")).alias("twin"),
    ).filter(is_object_sql)
    children_sql = """map_values(map_zip_with(
        try_cast(node AS map<string, variant>),
        try_cast(twin AS map<string, variant>),
        (key, a, b) -> struct(array_append(keys, key) AS keys, a AS node, b AS twin)))"""
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.selectExpr(
                "experiment_id",
                f"inline(coalesce({children_sql}, array(struct(keys, node, twin))))",
            )
        nodes = materialize(nodes)
        if nodes.filter(is_object_sql).isEmpty():
            break
    return nodes.selectExpr("*", "to_json(node) AS json").selectExpr(
        "experiment_id",
        "array_join(keys, '.') AS leaf_path",
        """CASE left(json, 1) WHEN '"' THEN 'string' WHEN '[' THEN 'list' WHEN 'n' THEN 'null'
                WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS kind""",
        "if(kind = 'list', NULL, string(twin)) AS leaf_text",
        "bigint(array_size(try_cast(node AS array<variant>))) AS list_length",
        "if(kind = 'number', leaf_text, json) AS leaf_json",
    )


def build_flat_json(leaves: DataFrame, experiment_ids: DataFrame) -> DataFrame:
    """Build one flat JSON line per experiment. Each group collects only one document's leaves."""
    members = leaves.select(
        "experiment_id",
        concat(lit(","), to_json_string("leaf_path"), lit(":"), "leaf_json"),
    )
    placeholder_rows = experiment_ids.selectExpr("experiment_id", "'' AS member")
    json_line = concat(
        lit('{"experiment_id":'), to_json_string("experiment_id"), "members", lit("}")
    )
    return (
        placeholder_rows.union(members)
        .groupBy("experiment_id")
        .agg(expr("array_join(sort_array(collect_list(member)), '') AS members"))
        .select(json_line.alias("line"))
    )
