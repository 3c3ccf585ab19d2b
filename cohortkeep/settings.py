"""Per-consortium configuration: buckets, the file ID namespace, vocabularies and overrides."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Default vocabularies, mapping archive values to catalog terms.
FILE_FORMATS = {"BAM": "bam", "FASTQ": "fastq", "bam_index": "bai"}
SPECIES = {"Homo Sapiens": "Human"}
SEXES = {"M": "male", "F": "female"}
PLATFORMS = {
    "Illumina NextSeq 500": "NextSeq500",
    "Illumina HiSeq 2500": "HiSeq2500",
    "Illumina HiSeq 4000": "HiSeq4000",
    "Illumina MiSeq": "MiSeq",
    "Illumina HiSeq X Ten": "HiSeqX",
    "BioNano IrysView": "BionanoIrys",
    "Illumina HiSeq 2500,Illumina NextSeq 500": "HiSeq2500,NextSeq500",
    "Illumina NextSeq 500,Illumina HiSeq 2500": "HiSeq2500,NextSeq500",
    "Illumina HiSeq 4000,Illumina MiSeq": "HiSeq4000,MiSeq",
    "Illumina MiSeq,Illumina HiSeq 4000": "HiSeq4000,MiSeq",
}
ASSAYS = {
    "Whole genome sequencing": "wholeGenomeSeq",
    "Exome sequencing": "exomeSeq",
    "Optical genome imaging": "wholeGenomeOpticalImaging",
}

# Default overrides for known errors in the archive: assay by experiment ID, site by site name.
ASSAY_OVERRIDES = dict.fromkeys(("675", "777", "778"), "targetedSequencing")
SITE_OVERRIDES = {"Marrowick": "GR-7104"}


@dataclass(frozen=True)
class Settings:
    """Configuration passed to jobs as their ``settings`` argument.

    Attributes:
        standard_buckets: The archive's own buckets, whose files the consortium mirrors.
        mirror_bucket: The consortium's bucket. Only files in it can be registered.
        storage_location_id: The catalog's ID for the mirror bucket.
        shared_upload_folder: A folder that many submissions upload to. The mirror keeps one copy
            of it for each submission.
        sync_folder: The name of the catalog folder that files are synced to.
        namespace: The UUID namespace of stable file IDs. Changing it changes file names.
        consortium: The value of the manifest's ``consortium`` column.
        excluded_subject_ids: IDs of subject records that must not be used to annotate files.
        id_source, study, study_species: Constant values set by an annotation update.
    """

    standard_buckets: Sequence[str] = (
        "Archive_Pool",
        "Archive_Central_1",
        "Archive_Central_2",
        "Archive_Central_3",
        "Archive_Central_4",
    )
    mirror_bucket: str = "Study_Mirror"
    storage_location_id: str = "501"
    shared_upload_folder: str = "archive_data/DataSubmissions"
    sync_folder: str = "archive_data"
    namespace: str = str(uuid.NAMESPACE_URL)
    consortium: str = "Study"
    excluded_subject_ids: Sequence[str] = ("92027",)
    id_source: str = "Archive"
    study: str = "referenceBrain"
    study_species: str = "Human"
    file_formats: Mapping[str, str] = field(default_factory=FILE_FORMATS.copy)
    species: Mapping[str, str] = field(default_factory=SPECIES.copy)
    sexes: Mapping[str, str] = field(default_factory=SEXES.copy)
    platforms: Mapping[str, str] = field(default_factory=PLATFORMS.copy)
    assays: Mapping[str, str] = field(default_factory=ASSAYS.copy)
    assay_overrides: Mapping[str, str] = field(default_factory=ASSAY_OVERRIDES.copy)
    site_overrides: Mapping[str, str] = field(default_factory=SITE_OVERRIDES.copy)


DEFAULTS = Settings()

# The reference donor, whose tissue every lab receives. Count reports exclude it by default.
REFERENCE_DONOR_GUID = "GUID_REFERENCE01"
