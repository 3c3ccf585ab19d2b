"""Shared views of the archive that jobs use as input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortkeep.operators import harmonize, submissions, templates
from cohortkeep.operators.experiments import harmonize_experiments
from cohortkeep.operators.membership import bloom_might_contain
from cohortkeep.operators.records import (
    explode_documents,
    explode_raw_records,
    with_lineage,
)
from cohortkeep.operators.relational import Keys, filter_by_keys
from cohortkeep.operators.responses import (
    EXPERIMENT_FEED,
    GUID_FEED,
    GUID_SKELETON_FEED,
    SUBMISSION_FEED,
    Feed,
    get_current_documents,
    get_current_responses,
    build_guid_feed,
    parse_bodies,
    rejected_responses,
)
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.sources.sinks import Writer, as_table
from cohortkeep.sources.store import TableStore, Upsert
from cohortkeep.sources.tables import is_small_table, read_table
from cohortkeep.terms import DATA_FILE, RECORD_TYPES, SAMPLE, SUBJECT, TISSUE

# Stored tables: the parsed records, and the source response for each request's records.
RECORDS_TABLE = "records"
REQUESTS_TABLE = "requests"


def _resolve_record_types(record_types: Sequence[str]) -> Sequence[str]:
    if unknown := set(record_types).difference(RECORD_TYPES):
        raise ValueError(
            f"Unknown record types {sorted(unknown)}. Choose from {RECORD_TYPES}."
        )
    return record_types or RECORD_TYPES


def lineage_properties(settings: Settings) -> dict[str, list[str]]:
    """Return the settings that stored records depend on, to be saved as store properties."""
    return {"standard_buckets": sorted(settings.standard_buckets)}


def require_same_lineage(store: TableStore, settings: Settings) -> None:
    """Raise ``ValueError`` if the stored records' lineage was derived with different settings."""
    for name, value in lineage_properties(settings).items():
        if store.properties.get(name, value) != value:
            raise ValueError(
                f"The records in {store.folder} were stored with other {name}."
            )


def split_valid_and_rejected(
    responses: DataFrame, feed: Feed
) -> tuple[DataFrame, Writer]:
    """Parse the current responses once, returning documents and a writer for rejected responses."""
    documents = materialize(get_current_documents(responses, feed).drop("body"))
    return documents, as_table(rejected_responses(responses, documents, feed))


class ParsedGuidResponses:
    """GUID responses parsed once, for jobs that need both records and rejected responses."""

    def __init__(
        self,
        raw_responses: DataFrame,
        settings: Settings,
        applied: DataFrame | None = None,
        by_type: bool = False,
        in_place: bool = False,
    ) -> None:
        """Parse the current responses, skipping any that are no newer than those in ``applied``.

        Args:
            by_type: Materialize as a table partitioned by record type, for jobs that read each
                type separately. Otherwise the rows are checkpointed, which is faster to write.
            in_place: See ``get_current_responses``.
        """
        current = get_current_responses(
            raw_responses, GUID_FEED, applied, in_place=in_place
        )
        rows = explode_documents(parse_bodies(current, GUID_FEED), outer=True)
        rows = with_lineage(rows, settings).drop("links")
        self._landed = raw_responses
        self._rows = (
            materialize_as_table(rows, "short_name") if by_type else materialize(rows)
        )

    def records(self) -> DataFrame:
        """Return the parsed records with their collections and submissions."""
        return self._rows.filter("row_pos IS NOT NULL")

    def responses(self) -> DataFrame:
        """Return each parsed response with the ``subjectkeys`` of its records, if any."""
        # collect_set drops nulls, so wrap the key in a struct to preserve null subject keys.
        subjectkey_expr = (
            "if(row_pos IS NULL, NULL, struct(elements['subjectkey'] AS subjectkey))"
        )
        grouped = self._rows.groupBy(*GUID_FEED.request, "fetched_at", "response_id")
        return grouped.agg(
            expr(f"collect_set({subjectkey_expr}).subjectkey AS subjectkeys")
        )

    def rejected(self, defects: Sequence[str] = ("malformed",)) -> DataFrame:
        """Return the failed responses and the parsed responses with any of the given defects."""
        return rejected_responses(self._landed, self._rows, GUID_FEED, defects)


@dataclass(frozen=True)
class Archive:
    """Views over the raw data ingested from the archive.

    All views except ``harvest`` are lazy, with one caveat: for large response tables, the current
    responses are selected eagerly by key to avoid shuffling their bodies. The same applies to the
    required rows of a large objects table.

    Attributes:
        records_dir: Output directory of ``stream_current_records``. If set, records are read from
            there and only newer responses are parsed. That parsing is eager.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS
    records_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def guid_responses(self, *record_types: str, guids: Keys = None) -> DataFrame:
        """Return the responses for the given record types, defaulting to all three."""
        responses = filter_by_keys(
            self.table("guid_responses"),
            "short_name",
            _resolve_record_types(record_types),
        )
        return filter_by_keys(responses, "guid", guids)

    def is_large(self, table: str = "guid_responses") -> bool:
        """Return whether a table is large enough to benefit from key filtering before a shuffle."""
        return not is_small_table(self.spark, self.data_dir, table)

    def documents(self, raw_responses: DataFrame, feed: Feed) -> DataFrame:
        """Return the current documents from a subset of this archive's GUID responses."""
        return get_current_documents(raw_responses, feed, in_place=self.is_large())

    def outlines(self) -> DataFrame:
        """Return the current documents without their record contents."""
        return self.documents(self.guid_responses(), GUID_SKELETON_FEED)

    def records(self, *record_types: str) -> DataFrame:
        """Return the current records without their links."""
        if self.records_dir:
            return self._kept_records(record_types)
        documents = self.documents(
            self.guid_responses(*record_types), build_guid_feed(links=False)
        )
        return explode_documents(documents).drop("links")

    def traced_records(self, *record_types: str) -> DataFrame:
        """Return the current records with their collection and submission lineage."""
        if self.records_dir:
            require_same_lineage(
                TableStore(self.spark, self.records_dir), self.settings
            )
            return self._kept_records(record_types)
        documents = self.documents(self.guid_responses(*record_types), GUID_FEED)
        return with_lineage(explode_documents(documents), self.settings).drop("links")

    def _kept_records(self, record_types: Sequence[str]) -> DataFrame:
        """Return the stored records with newer responses upserted by request key."""
        store = TableStore(self.spark, self.records_dir)
        stored_records = filter_by_keys(
            store.read(RECORDS_TABLE), "short_name", _resolve_record_types(record_types)
        )
        raw_responses = self.guid_responses(*record_types)
        new_responses = get_current_responses(
            raw_responses.drop("body"), GUID_FEED, store.read(REQUESTS_TABLE)
        )
        new_responses = materialize_as_table(new_responses)
        raw_responses = raw_responses.filter(
            bloom_might_contain(new_responses.select("response_id"))
        )
        new_records = ParsedGuidResponses(
            filter_by_keys(raw_responses, "response_id", new_responses), self.settings
        ).records()
        return Upsert(new_records, GUID_FEED.request, new_responses).applied_to(
            stored_records.select(new_records.columns)
        )

    def lineage(self, *record_types: str) -> DataFrame:
        """Return the same records as ``traced_records``, with links instead of elements."""
        documents = self.documents(
            self.guid_responses(*record_types), build_guid_feed(elements=False)
        )
        return with_lineage(explode_raw_records(documents), self.settings)

    def harvest(
        self, *record_types: str, guids: Keys = None, by_type: bool = False
    ) -> ParsedGuidResponses:
        """Eagerly parse the current responses."""
        raw_responses = self.guid_responses(*record_types, guids=guids)
        return ParsedGuidResponses(
            raw_responses, self.settings, by_type=by_type, in_place=self.is_large()
        )

    def sample_files(self) -> DataFrame:
        """Return the harmonized files of all sample records, without lineage."""
        return harmonize.sample_files(self.records(SAMPLE), self.settings)

    def tissues(self) -> DataFrame:
        """Return the harmonized tissue records, including duplicates."""
        return harmonize.tissues(self.records(TISSUE), self.settings)

    def subjects(self) -> DataFrame:
        """Return the harmonized, non-excluded subject records, including duplicates."""
        return harmonize.subjects(self.records(SUBJECT), self.settings)

    def experiments(self) -> DataFrame:
        """Return the harmonized current experiments."""
        documents = get_current_documents(
            self.table("experiment_responses"), EXPERIMENT_FEED
        )
        return harmonize_experiments(documents, self.settings)

    def completed_submissions(self, collection_ids: Keys = None) -> DataFrame:
        """Return the submissions that collections list as completed, whether retrieved or not."""
        raw_responses = self.table("submission_responses")
        is_large = self.is_large("submission_responses")
        documents = get_current_documents(
            raw_responses, SUBMISSION_FEED, in_place=is_large
        )
        completed = submissions.completed_submissions(
            submissions.flatten_submissions(documents)
        )
        return filter_by_keys(completed, "collection_id", collection_ids)

    def loaded_submissions(self, collection_ids: Keys = None) -> DataFrame:
        """Return the completed submissions that were also retrieved."""
        return submissions.loaded_submissions(
            self.completed_submissions(collection_ids)
        )

    def listed_files(
        self, file_type: str | None = None, submission_ids: Keys = None
    ) -> DataFrame:
        """Return the fully uploaded files, deduplicated."""
        rows = filter_by_keys(
            self.table("submission_files"), "submission_id", submission_ids
        )
        return submissions.listed_files(rows, file_type)

    def uploaded_files(self, file_type: str | None = None) -> DataFrame:
        """Return the fully uploaded files, including rows ingested more than once."""
        return submissions.uploaded_files(self.table("submission_files"), file_type)

    def collection_files(self, file_type: str | None = None) -> DataFrame:
        """Return the listed files of the loaded submissions, joined to their collections."""
        return submissions.join_collections(
            self.listed_files(file_type), self.loaded_submissions()
        )

    def template_pieces(self, files: DataFrame, types: Sequence[str] = ()) -> DataFrame:
        """Parse data files into chunks, optionally only the files that mention one of ``types``.

        If the objects table is large, objects not referenced by ``files`` are never shuffled.
        """
        objects = self.table("stored_objects")
        if not self.is_large("stored_objects"):
            candidate_objects = (
                templates.filter_by_manifest_types(objects, types) if types else objects
            )
            return templates.parse_templates(
                files, candidate_objects, "inner" if types else "left"
            )
        file_contents = submissions.join_object_content(
            materialize_as_table(files), objects
        )
        return templates.parse_contents(
            templates.filter_by_manifest_types(file_contents, types)
            if types
            else file_contents
        )

    def manifests(self, loaded_submissions: DataFrame) -> DataFrame:
        """Return the chunks of the manifests that list the given submissions' GUIDs."""
        objects = self.table("stored_objects")
        manifest_files = templates.choose_guid_manifests(
            self.uploaded_files(DATA_FILE), objects
        )
        manifest_files = submissions.join_collections(
            manifest_files, loaded_submissions
        )
        return self.template_pieces(manifest_files, templates.GUID_TEMPLATES)

    def collection_guids(self, collection_ids: Keys = None) -> DataFrame:
        """Return the distinct donor GUIDs in each collection's loaded submissions."""
        return get_guids_by_collection(
            self.manifests(self.loaded_submissions(collection_ids))
        )


def get_guids_by_collection(manifests: DataFrame) -> DataFrame:
    """Return the distinct GUIDs referenced in each collection's manifests."""
    return templates.explode_guids(
        templates.with_guids(manifests), "collection_id"
    ).distinct()
