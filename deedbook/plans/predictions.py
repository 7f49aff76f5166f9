"""Models trained on warehouse data. All rows are scored; keys divisible by five are held out for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.prediction import conversion_scores, unit_value_estimates
from deedbook.plans.inputs import read_current


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of each current lead."""
    leads, sales = (
        read_current(spark, data_dir, name)
        for name in ("leads_history", "sales_history")
    )
    return conversion_scores(leads, sales, held_out=F.col("lead_id") % 5 == 0)


def unit_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the unit value of each current sale, including sales with a missing value."""
    predictions = unit_value_estimates(
        read_current(spark, data_dir, "sales_history"),
        held_out=F.col("src_id") % 5 == 0,
    )
    return predictions.selectExpr(
        "id AS history_id", "src_id AS sale_id", "unit_value", "role", "estimate"
    )
