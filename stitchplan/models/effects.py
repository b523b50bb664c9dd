"""Linear and logistic regression on categorical features, with one coefficient per value.

Feature hashing keeps the model size independent of the data and avoids a join when scoring.
Regularization shrinks the effects of rare values towards zero; null and unseen values have none.
Training uses one weighted row per combination of values instead of the individual examples.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stitchplan.functions.expressions import named_exprs
from stitchplan.storage.scratch import stored

_NUM_HASHED_FEATURES = 2**16
_FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 60,
    "tol": 1e-4,
}


def with_risk(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    l2_penalty: float = 2,
) -> DataFrame:
    """Add ``risk``, the predicted probability of a boolean label, or 0.5 without training data."""
    weighted_df = stored(
        train_df.groupBy(*features, *named_exprs(label=f"double({label})")).agg(
            *named_exprs(weight="count(*)")
        )
    )
    num_examples, label_mean, has_variance = _summarize_labels(weighted_df)
    if not has_variance:
        return df.withColumn("risk", lit(0.5 if label_mean is None else label_mean))
    hasher = _build_feature_hasher(features)
    estimator = LogisticRegression(regParam=l2_penalty / num_examples, **_FIT_PARAMS)
    predictions = estimator.fit(hasher.transform(weighted_df)).transform(
        hasher.transform(df)
    )
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def with_estimate(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    default: float,
    l2_penalty: float = 0.1,
) -> DataFrame:
    """Add ``estimate``, the predicted numeric label, or ``default`` without training data."""
    weighted_df = stored(
        train_df.groupBy(*features).agg(
            *named_exprs(label=f"avg({label})", weight="count(*)")
        )
    )
    num_examples, label_mean, has_variance = _summarize_labels(weighted_df)
    if not has_variance:
        return df.withColumn(
            "estimate", lit(float(default) if label_mean is None else label_mean)
        )
    hasher = _build_feature_hasher(features)
    estimator = LinearRegression(
        regParam=l2_penalty / num_examples,
        solver="l-bfgs",
        predictionCol="estimate",
        **_FIT_PARAMS,
    )
    predictions = estimator.fit(hasher.transform(weighted_df)).transform(
        hasher.transform(df)
    )
    return predictions.select(*df.columns, "estimate")


def _summarize_labels(weighted_df: DataFrame) -> tuple:
    weighted_mean = "sum(label * weight) / sum(weight)"
    return weighted_df.selectExpr(
        "sum(weight)", weighted_mean, "min(label) < max(label)"
    ).first()


def _build_feature_hasher(features: Sequence[str]) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
