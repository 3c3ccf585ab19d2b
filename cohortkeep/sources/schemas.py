"""Schemas of the input tables and of the JSON response bodies they contain."""

_RESPONSE_COLUMNS_DDL = "fetched_at timestamp, http_status int, body string"

TABLE_SCHEMAS = {
    "guid_responses": (
        f"response_id bigint, guid string, short_name string, page bigint, {_RESPONSE_COLUMNS_DDL}"
    ),
    "submission_responses": (
        f"response_id bigint, endpoint string, request_key string, page bigint, {_RESPONSE_COLUMNS_DDL}"
    ),
    "experiment_responses": f"response_id bigint, experiment_id string, {_RESPONSE_COLUMNS_DDL}",
    "submission_files": """
        file_id bigint, submission_id string, file_pos bigint, file_type string,
        file_remote_path string, status string, md5sum string, size string,
        created_date string, modified_date string""",
    "stored_objects": "uri string, last_modified timestamp, content binary",
    "sample_sheet": """
        line_id bigint, subjectkey string, experiment_id string, src_subject_id string,
        sample_id_original string, sample_description string, organism string, site string,
        data_file1 string, data_file1_type string, data_file2 string, data_file2_type string,
        data_file3 string, data_file3_type string, data_file4 string, data_file4_type string""",
    "upload_manifest": """
        line_id bigint, queued_at timestamp, parent_id bigint, data_file string, file_name string,
        md5 string, size string, expected_handle_id bigint, file_format string, datasetid string,
        subjectkey string, sample_id_original string, site string""",
    "catalog_entities": """
        entity_id bigint, version_number int, entity_type string, parent_id bigint, name string,
        md5 string, handle_id bigint, modified_at timestamp,
        annotations array<struct<name: string, value: string>>""",
    "catalog_handles": """
        handle_id bigint, concrete_type string, file_name string, content_size bigint,
        content_type string, content_md5 string, bucket_name string, object_key string,
        storage_location_id string""",
    "labs": "pos bigint, grant_id string, name string, collection_id string",
    "dataset_map": """
        pos bigint, submission_id string, experiment_id string, dataset_id string,
        short_name string""",
    "dataset_tracking": """
        datasetid string, experiment_id string, submission_id string, grant_id string,
        lab_group string, data_liaison string, sample_type string, technology string""",
}

# In the schemas below, "unread" marks a string field that no job uses. The parser only validates it.


def build_guid_document_schema(*, elements: bool = True, links: bool = True) -> str:
    """Build the GUID document schema, optionally skipping element and link string fields.

    Every variant accepts the same bodies, but skipping those fields parses up to twice as fast.
    """
    element_ddl = "name: string, value: string, md5sum: string, size: string"
    link_ddl = "rel: string, href: string, value: unread, md5sum: unread, size: unread"
    element_ddl = element_ddl if elements else element_ddl.replace("string", "unread")
    link_ddl = link_ddl if links else link_ddl.replace("string", "unread")
    return f"""struct<
        guid: unread,
        currentGUID: string,
        age: array<struct<
            value: bigint,
            dataStructureRow: array<struct<
                shortName: unread,
                rowNumber: bigint,
                datasetId: bigint,
                links: struct<link: array<struct<{link_ddl}>>>,
                dataElement: array<struct<{element_ddl}>>
            >>
        >>
    >"""


SUMMARY_DOCUMENT_SCHEMA = "struct<dataStructures: variant, consent: variant>"

SUBMISSION_OBJECT_SCHEMA = """struct<
    _links: struct<self: struct<href: string>>,
    collection: struct<id: string, title: string>,
    submission_id: string,
    submission_status: string,
    dataset_title: string,
    dataset_description: unread,
    dataset_created_date: string,
    dataset_modified_date: string
>"""

_PRODUCTS_SCHEMA = "array<struct<vendorName: string, value: string>>"

EXPERIMENT_DOCUMENT_SCHEMA = f"""struct<omicsOrFMRIOrEEG: struct<sections: struct<
    additionalinformation: struct<
        analysisSoftware: struct<software: {_PRODUCTS_SCHEMA}>,
        equipment: struct<equipmentName: {_PRODUCTS_SCHEMA}>
    >,
    experimentparameters: struct<
        molecule: struct<moleculeName: string>,
        platform: struct<platformName: string, platformSubType: string, vendorName: string>,
        technology: struct<applicationName: string, applicationSubType: string>
    >,
    extraction: struct<
        extractionProtocols: struct<protocolName: array<string>>,
        extractionKits: struct<extractionKit: {_PRODUCTS_SCHEMA}>
    >,
    processing: struct<
        processingKits: struct<processingKit: {_PRODUCTS_SCHEMA}>,
        processingProtocols: struct<
            processingProtocol: array<struct<technologyName: string, value: string>>
        >
    >
>>>"""
