"""Constants defined by the archive: record types, templates, statuses and file types."""

# Record types, as they appear in the short_name of a request.
SAMPLE = "genomics_sample03"
SUBJECT = "genomics_subject02"
TISSUE = "nichd_btb02"
RECORD_TYPES = (SAMPLE, SUBJECT, TISSUE)
SUMMARY = "summary"

# CSV templates that labs use to submit these record types.
SAMPLE_TEMPLATE = "genomics_sample"
SUBJECT_TEMPLATE = "genomics_subject"
TISSUE_TEMPLATE = "nichd_btb"
TEMPLATES = (SAMPLE_TEMPLATE, SUBJECT_TEMPLATE, TISSUE_TEMPLATE)

# Status values for a completed submission and a fully uploaded file.
SUBMISSION_COMPLETED = "Upload Completed"
FILE_COMPLETE = "Complete"

# File types in a submission's file listing, and the role each maps to.
ASSOCIATED_FILE = "Submission Associated File"
DATA_FILE = "Submission Data File"
FILE_ROLES = {
    ASSOCIATED_FILE: "associated",
    DATA_FILE: "data",
    "Submission Manifest File": "manifest",
    "Submission Data Package": "package",
    "Submission Ticket": "ticket",
    "Submission Memento": "memento",
}
