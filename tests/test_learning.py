from __future__ import annotations

import hashlib
import json

from cohortkeep.plans import learning
from cohortkeep.plans.specimens import apply_alias_spec
from cohortkeep.sources.versions import get_published_path
from tests import builders as b
from tests.builders import POOL_PREFIX
from tests.results import to_multiset, query_reference_relation, read_published_lines


def is_held_out(key: str) -> bool:
    return hashlib.md5(key.encode()).hexdigest()[0] in "0123"


def read_accuracy_report(out: str) -> dict:
    [line] = read_published_lines(out, "accuracy")
    return json.loads(line)


def test_format_model_is_accurate_and_saved_model_reproduces_predictions(
    spark, small_dir, out
):
    result = learning.predict_file_format(spark, small_dir, out)
    rows = result.collect()
    paths = (
        query_reference_relation(small_dir, "normalize_samples")["data_file"]
        .unique()
        .to_pylist()
    )
    assert sorted(row.data_file for row in rows) == sorted(paths)
    assert all(
        r.held_out == is_held_out(r.data_file) and 0 <= r.confidence <= 1 for r in rows
    )
    is_correct = [
        row.predicted == row.declared for row in rows if row.held_out and row.declared
    ]
    assert (
        read_accuracy_report(out)["accuracy"]
        == sum(is_correct) / len(is_correct)
        >= 0.9
    )
    assert to_multiset(
        learning.predict_file_format(spark, small_dir, model_dir=out)
    ) == to_multiset(result)


def test_assay_model_outperforms_majority_class_baseline(spark, small_dir, out):
    rows = learning.predict_sample_assay(spark, small_dir, out).collect()
    training_labels = {row.assay for row in rows if row.assay and not row.held_out}
    assert {row.predicted for row in rows} <= training_labels
    report = read_accuracy_report(out)
    assert report["n_held_out"] >= 200
    assert 1 - report["accuracy"] <= 0.6 * (1 - report["baseline_accuracy"])


def test_held_out_labels_do_not_leak_into_training(spark, land):
    paths = [f"{POOL_PREFIX}/{n}.bam" for n in range(40)]
    records = [
        b.sample("1", p, data_file1_type="x" if is_held_out(p) else "BAM")
        for p in paths
    ]
    result = learning.predict_file_format(
        spark, land(guid_responses=[b.samples(1, *records)])
    )
    assert to_multiset(result, "predicted", "confidence") == {("bam", 1.0): 40}


def test_format_model_handles_high_cardinality_labels(spark, land):
    files = [
        (f"{POOL_PREFIX}/{n}.x{format_id}", f"format {format_id}")
        for format_id in range(400)
        for n in range(12)
    ]
    records = [b.sample("1", path, data_file1_type=label) for path, label in files]
    result = learning.predict_file_format(
        spark, land(guid_responses=[b.samples(1, *records)])
    )
    held_out_rows = result.filter("held_out").collect()
    assert len({row.declared for row in held_out_rows}) > 300
    assert all(row.predicted == row.declared for row in held_out_rows)


def test_samples_with_invalid_features_are_not_dropped(spark, awkward_dir):
    result = learning.predict_sample_assay(spark, awkward_dir).dropna(
        subset="predicted"
    )
    assert to_multiset(result, "genomics_sample03_id") == {
        (str(n),): 1 for n in range(1, 6)
    }


def test_clusters_spelling_variants_into_usable_alias_spec(spark, land, out):
    # The misspellings are synthetic test data.
    variants = {
        "Temporal_Lobe ": "temporal lobe",
        "temporal lbe": "temporal lobe",
        "frozen temporal lobe, left": "temporal lobe",
        "TMP": "temporal lobe",
        "BLD": "whole blood",
        "(whole blood)": "whole blood",
    }
    canonical_terms = ["temporal lobe", "frontal lobe", "whole blood", "brain area 10"]
    unmatched_terms = ["brain area 11", "not whole blood", "???", "XYZ"]
    term_by_spelling = {
        term: term for term in canonical_terms + unmatched_terms
    } | variants
    records = [
        b.sample("1", sample_description=spelling, sample_id_biorepository=term)
        for spelling, term in term_by_spelling.items()
    ]
    spellings = [*term_by_spelling, *canonical_terms * 20, "nan", None]
    sheet = [
        {"line_id": n, "sample_description": text} for n, text in enumerate(spellings)
    ]
    data_dir = land(guid_responses=[b.samples(1, *records)], sample_sheet=sheet)

    vocabulary_df = learning.learn_description_vocabulary(spark, data_dir, out)
    assert to_multiset(vocabulary_df, "spelling", "term") == dict.fromkeys(
        term_by_spelling.items(), 1
    )
    aliased_df = apply_alias_spec(
        spark, data_dir, spec_path=get_published_path(spark, out, "alias_spec")
    )
    assert {row.sample_description for row in aliased_df.collect()} == {
        *canonical_terms,
        *unmatched_terms,
        "nan",
        None,
    }
