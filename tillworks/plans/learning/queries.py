"""Model entry points for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.learning import forecasts, recommendations, segments
from tillworks.plans.runs.outcomes import launch_outcomes
from tillworks.sources.tables import read_table, read_tables


def run_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure or timeout probability of each launch in the last four weeks, based on earlier runs."""
    launches, polls = read_tables(spark, data_dir, "run_launches", "run_polls")
    return forecasts.predict_failure_risk(launches, launch_outcomes(launches, polls))


def run_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each launch in the last four weeks, based on earlier runs and assuming success."""
    launches, polls = read_tables(spark, data_dir, "run_launches", "run_polls")
    return forecasts.predict_duration(launches, launch_outcomes(launches, polls))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segments.customer_segments(read_table(spark, data_dir, "ventas"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer. The last four weeks are held out for evaluation."""
    return recommendations.recommend(
        recommendations.training_sales(read_table(spark, data_dir, "ventas"))
    )
