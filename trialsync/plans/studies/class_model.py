"""Classifier that predicts a study's class before its organizations have been entered."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.studies import study_class
from trialsync.functions.text import null_to_empty
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import materialize, resolve_output_folder

_ATTRIBUTES = ("study_type__v", "critical_path_study__c", "sponsoringfunding__c")

# Number of hash buckets for terms. This bounds the size of the model sent to tasks.
_NUM_FEATURES = 1 << 14


def study_terms() -> Column:
    """Build the model's input terms from a study's title tokens and attributes."""
    tokens = F.regexp_extract_all(
        F.lower(null_to_empty("protocol_title__clin")), F.lit(r"\p{L}+"), 0
    )
    attributes = (
        F.concat(F.lit(f"{name}="), null_to_empty(name)) for name in _ATTRIBUTES
    )
    return F.array_union(tokens, F.array(*attributes))


def fit_class_model(train_df: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit and save an L2-regularised logistic regression of ``label`` on the presence of ``terms``.

    Features are not standardised, so regularisation shrinks the weights of rare terms (mostly drug
    and disease names) far more than those of common terms.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        regParam=0.01, standardization=False, maxIter=30, tol=1e-4
    )
    path = resolve_output_folder(train_df.sparkSession, path)
    Pipeline(stages=[hashing_tf, regression]).fit(train_df).write().overwrite().save(
        path
    )
    # Reload the model to drop its training summary. The summary references the SparkSession, which
    # is no longer serializable once any of its jobs has used an Observation.
    return PipelineModel.load(path)


def _evaluate_model(test_df: DataFrame, has_both_classes: bool) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="irt_probability")
    auc = evaluator.evaluate(test_df) if has_both_classes else None
    error = F.abs(F.col("irt_probability") - F.col("label"))
    return test_df.agg(
        F.count("*").alias("test_rows"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((error < 0.5).cast("int")).alias("accuracy"),
        F.avg(error * error).alias("brier_score"),
    )


def study_class_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_from: str = "2025-07-01",
) -> DataFrame:
    """Predict each study's probability of being an IRT study from its title and attributes alone.

    Trains ``model`` on labelled studies modified before ``test_from``, evaluates it on the other
    labelled studies and writes the metrics to ``quality``. If the training set does not contain
    both classes, every probability is 0.5.
    """
    output = resolve_output_folder(spark, output)
    known_class = F.col("study_class")
    data_split = (
        F.when(known_class == "", "UNLABELLED")
        .when(F.col("modified_date__v") < test_from, "TRAIN")
        .otherwise("TEST")
    )
    studies = materialize(
        read_table(spark, source, "ctms_studies")
        .withColumn(
            "study_class", study_class(F.col("organization_names.data.name__v"))
        )
        .select(
            "id",
            "study_class",
            data_split.alias("data_split"),
            (known_class == rules.IRT_STUDY).cast("double").alias("label"),
            study_terms().alias("terms"),
        )
    )
    is_train, is_test = (F.col("data_split") == name for name in ("TRAIN", "TEST"))
    labels = (F.when(split, F.col("label")) for split in (is_train, is_test))
    can_train, can_compute_auc = studies.agg(
        *(F.min(label) < F.max(label) for label in labels)
    ).first()

    if can_train:
        model = fit_class_model(studies.filter(is_train), f"{output}/model")
        scored = model.transform(studies).withColumn(
            "irt_probability", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = studies.withColumn("irt_probability", F.lit(0.5))
    scored = materialize(
        scored.select(*studies.drop("terms").columns, "irt_probability")
    )
    write_table(
        _evaluate_model(scored.filter(is_test), bool(can_compute_auc)),
        f"{output}/quality",
    )
    return scored.drop("label")
