"""Linear models over the warehouse's categorical columns.

Feature hashing avoids collecting a vocabulary and needs no special handling for unseen categories. All weights share
the same Gaussian prior (L2 regularization), which shrinks rare campaigns and locations towards the overall mean.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import is_finite, plain_number
from deedbook.operators.columns import FLOATS, columns_of_type, fill_nulls, map_columns
from deedbook.operators.versions import deduplicate_by_key
from deedbook.sources.scratch import write_scratch

LEAD_FEATURES = (
    "lead_source",
    "method_of_contact",
    "lead_type",
    "campaign",
    "buyer",
    "seller",
    "commercial",
    "budget",
    "area_id",
)
UNIT_FEATURES = (
    "property_type",
    "unit_location",
    "area_id",
    "compound_id",
    "sale_category",
    "years_of_payment",
)

_HASH_BUCKETS = 1 << 16
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def conversion_scores(
    leads: DataFrame, sales: DataFrame, held_out: Column, prior_strength: float = 10.0
) -> DataFrame:
    """Predict each lead's conversion probability, returning ``lead_id``, ``converted``, ``held_out`` and ``score``.

    ``held_out`` is a predicate on ``lead_id`` that selects the holdout set, excluded from training for evaluation.
    """
    conversions = (
        sales.select("lead_id").distinct().withColumn("converted", F.lit(True))
    )
    unique_leads = deduplicate_by_key(leads, *LEAD_FEATURES).withColumnRenamed(
        "src_id", "lead_id"
    )
    budget = F.col("budget")
    labelled = unique_leads.join(conversions, "lead_id", "left").withColumns(
        {
            "label": F.col("converted").isNotNull().cast("double"),
            "held_out": held_out,
            "budget": F.when(is_finite(budget) & (budget > 0), F.floor(F.log2(budget))),
        }
    )
    training_label = F.when(~F.col("held_out"), F.col("label"))
    written = write_scratch(
        labelled, training=F.count(training_label), rate=F.avg(training_label)
    )
    features_df = _with_features(written.read(), LEAD_FEATURES)
    base_rate = written.metrics["rate"]

    if base_rate in (None, 0, 1):
        scored = features_df.withColumn(
            "score", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        estimator = LogisticRegression(
            regParam=prior_strength / written.metrics["training"],
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        log_odds = _with_prediction(
            features_df, estimator.fit(features_df.where(~F.col("held_out")))
        )
        scored = log_odds.withColumn("score", 1 / (1 + F.exp(-F.col("prediction"))))
    return scored.select(
        "lead_id", (F.col("label") == 1).alias("converted"), "held_out", "score"
    )


def unit_value_estimates(
    sales: DataFrame, held_out: Column, prior_strength: float = 3.0
) -> DataFrame:
    """Add each sale's ``role`` (train, test or missing) and an ``estimate`` of its unit value.

    The model is trained on the log of the positive, finite values, excluding ``held_out`` rows.
    Estimates are clipped to the range of the training values, and are null only if the training set is empty.
    """
    value = F.col("unit_value")
    role = F.when(
        is_finite(value) & (value > 0), F.when(held_out, "test").otherwise("train")
    ).otherwise("missing")
    labelled = sales.withColumn("role", role).withColumn(
        "label", F.when(F.col("role") == "train", F.log(value))
    )
    training_count, min_label, max_label = labelled.agg(
        F.count("label"), F.min("label"), F.max("label")
    ).first()
    features_df = _with_features(labelled, UNIT_FEATURES)

    if min_label == max_label:
        predictions = features_df.withColumn(
            "prediction", F.lit(min_label).cast("double")
        )
    else:
        estimator = LinearRegression(
            regParam=prior_strength / training_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        predictions = _with_prediction(
            features_df, estimator.fit(features_df.where("role = 'train'"))
        )
    estimate = F.exp(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    return predictions.select(*sales.columns, "role", estimate.alias("estimate"))


def _with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add hashed ``features``. Each column is treated as categorical, with one category for all missing values."""
    categories = {f"{name}_category": F.col(name) for name in feature_cols}
    projected = df.withColumns(categories).select(
        F.struct(*df.columns).alias("row"), *categories
    )
    normalized = fill_nulls(
        map_columns(projected, plain_number, columns_of_type(projected, FLOATS))
    )
    hasher = FeatureHasher(
        inputCols=list(categories),
        categoricalCols=list(categories),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(normalized).select("row.*", "features")


def _with_prediction(
    df: DataFrame, model: LinearRegressionModel | LogisticRegressionModel
) -> DataFrame:
    """Add the linear ``prediction``. Only the weights are sent to tasks, as the model references the SparkSession."""
    weighted = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    ).transform(df)
    terms = F.unwrap_udt("terms")["values"]
    prediction = F.aggregate(
        terms, F.lit(model.intercept), lambda acc, term: acc + term
    )
    return weighted.withColumn("prediction", prediction)
