"""Logistic regression with feature hashing, so model size is independent of feature cardinality."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shoptrail.storage.scratch import materialize

_HASH_BUCKETS = 2**15


def fit_classifier(examples: DataFrame, reg_param: float) -> PipelineModel:
    """Fit a classifier that predicts ``label`` from all other columns."""
    # Add one all-null example per class so the fit is well defined even when a class is missing.
    dummy_examples = examples.sparkSession.sql("VALUES (0D), (1D) AS blanks(label)")
    hasher = FeatureHasher(
        inputCols=examples.drop("label").columns,
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    training = examples.unionByName(dummy_examples, allowMissingColumns=True)
    return Pipeline(stages=[hasher, regression]).fit(materialize(training))


def positive_class_probability() -> Column:
    """Return the probability of label 1 from a classifier's output."""
    return vector_to_array(col("probability"))[1]
