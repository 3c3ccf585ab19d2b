"""Jobs that train on the curated records to impute or validate the remaining ones.

Both prediction jobs write their ``model`` and its holdout ``accuracy``. If ``model_dir`` points to
the output folder of a previous run, they score with that run's model instead of training one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import classifier, vocabulary
from cohortkeep.operators.manifest import attach_experiments
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.sources.sinks import as_json, as_table
from cohortkeep.sources.versions import publish, get_published_path
from cohortkeep.terms import SAMPLE


def _train_and_predict(
    examples: DataFrame, output_dir: str | None, model_dir: str | None
) -> DataFrame:
    spark = examples.sparkSession
    examples = materialize(examples)
    if model_dir:
        model = spark.read.parquet(get_published_path(spark, model_dir, "model"))
    else:
        model = materialize_as_table(classifier.train(examples))
    predictions = classifier.predict(model, examples).drop("tokens")
    accuracy = classifier.evaluate_holdout_accuracy(predictions)
    publish(spark, output_dir, accuracy=as_json(accuracy), model=as_table(model))
    return predictions


def predict_file_format(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict file formats from paths and sizes, to impute missing ones and flag incorrect ones."""
    examples = classifier.build_file_examples(
        Archive(spark, data_dir, settings).sample_files()
    )
    predictions = _train_and_predict(examples, output_dir, model_dir)
    return predictions.withColumnRenamed("label", "declared")


def predict_sample_assay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict a sample's assay from its attributes, for samples whose experiment is unknown."""
    archive = Archive(spark, data_dir, settings)
    files = attach_experiments(archive.sample_files(), archive.experiments())
    predictions = _train_and_predict(
        classifier.build_sample_examples(files), output_dir, model_dir
    )
    return predictions.withColumnRenamed("label", "assay")


def learn_description_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group spelling variants of sample descriptions under canonical terms.

    Writes the proposed mapping as ``alias_spec``, which can be passed to ``apply_alias_spec`` after
    a curator has reviewed it. Samples from the same tissue are used to resolve abbreviations.
    """
    archive = Archive(spark, data_dir)
    column = "sample_description"
    element_exprs = map_values_sql(
        "elements", (column, "subjectkey", "sample_id_biorepository")
    )
    record_spellings = (
        archive.records(SAMPLE)
        .selectExpr(*element_exprs)
        .selectExpr(
            f"{column} AS spelling",
            "subjectkey || '/' || sample_id_biorepository context",
        )
    )
    sheet_spellings = archive.table("sample_sheet").selectExpr(column, "NULL")
    groups = materialize(
        vocabulary.group_spellings(record_spellings.union(sheet_spellings))
    )
    publish(
        spark,
        output_dir,
        alias_spec=as_json(vocabulary.build_alias_spec_parts(groups, column)),
    )
    return groups
