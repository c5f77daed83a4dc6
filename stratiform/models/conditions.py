"""Predict the weather description from the numeric measures.

Descriptions follow thresholds on rain, cloud, visibility, temperature and daylight, which makes a
decision tree a good fit. A tree is also robust to outliers, and can split missing values into their own
branch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.clock import timestamp_literal
from stratiform.functions.parsing import normalize_label
from stratiform.models.training import training_set
from stratiform.plans.documents import primary_field, primary_fields
from stratiform.schemas import MEASURES
from stratiform.sources.storage import materialize, new_scratch_folder
from stratiform.sources.tables import read_table

# Longer descriptions are free text rather than a weather category.
MAX_LABEL_LENGTH = 40

# Fill value for missing features, chosen to be below the range of every measure.
MISSING_SENTINEL = -1000.0


def build_condition_examples(documents: DataFrame) -> DataFrame:
    """Build one example per document with a current condition: a nullable ``label`` and ``inputs`` (measures and hour)."""
    label = normalize_label(primary_field("weatherDesc"))
    feature_columns = [
        *primary_fields(*MEASURES),
        F.hour(primary_field("localObsTimeStamp")),
    ]
    return documents.filter(F.get("current_condition", 0).isNotNull()).select(
        "document_id",
        "fetched_at",
        F.when(F.length(label) <= MAX_LABEL_LENGTH, label).alias("label"),
        F.array(
            *[
                F.coalesce(value.cast("double"), F.lit(MISSING_SENTINEL))
                for value in feature_columns
            ]
        ).alias("inputs"),
    )


def train_classifier(labelled_df: DataFrame, model_dir: str) -> None:
    """Fit the decision tree and save it with its label mapping to a new directory. Requires at least one example."""
    examples = labelled_df.select(
        "document_id", "label", array_to_vector("inputs").alias("features")
    )
    with training_set(examples, "document_id", labelled_df.count()) as train_df:
        # The extra class for unseen labels ensures the two classes the tree requires, even with a single label.
        indexer = StringIndexer(
            inputCol="label", outputCol="class", handleInvalid="keep"
        ).fit(train_df)
        classifier = DecisionTreeClassifier(
            labelCol="class", maxDepth=10, maxBins=128, minInstancesPerNode=5, seed=0
        )
        tree_model = classifier.fit(indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labelsArray[0]
    )
    PipelineModel([tree_model, label_decoder]).save(model_dir)


def predict_conditions(examples: DataFrame, model_dir: str) -> DataFrame:
    """Load the saved model and add the ``predicted`` description to each example."""
    scored = PipelineModel.load(model_dir).transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return scored.select(*examples.columns, "predicted")


def backtest_classifier(
    documents: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on the labelled documents fetched before ``cutoff`` and predict descriptions for the rest."""
    examples = materialize(build_condition_examples(documents), "examples")
    is_training = F.col("label").isNotNull() & (
        F.col("fetched_at") < timestamp_literal(cutoff)
    )
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        predictions = test_df.withColumn("predicted", F.lit(None).cast("string"))
    else:
        train_classifier(train_df, model_dir)
        predictions = predict_conditions(test_df, model_dir)
    return predictions.select("document_id", "label", "predicted")


def condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw documents fetched before 4 March 2024 and predict descriptions for later or unlabelled ones."""
    documents = read_table(spark, data_dir, "raw_documents")
    return backtest_classifier(
        documents, datetime(2024, 3, 4), new_scratch_folder(spark, "classifier")
    )
