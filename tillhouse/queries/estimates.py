"""Sketch, forecast and ML queries whose results have no exact SQL equivalent."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    expenses,
    forecasting,
    recommendations,
    returns,
    sections,
    segments,
)
from tillhouse.operators import sketches
from tillhouse.operators.customers import customer_column
from tillhouse.queries.inputs import create_scratch_zone, lines, tickets
from tillhouse.sources.exports import read_export

# Default start dates of the holdout periods used to compare predictions with actual sales.
FORECAST_START = datetime.date(2024, 12, 2)
RECOMMENDATION_DATE = datetime.date(2024, 10, 1)


def approx_product_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct ticket count for each product."""
    return sketches.approx_product_tickets(lines(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket totals by month and daypart."""
    return sketches.approx_ticket_quantiles(tickets(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequent products without counting the long tail."""
    return sketches.approx_best_sellers(lines(spark, data_dir))


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches and merge them to estimate counts for longer periods."""
    zone = create_scratch_zone(spark)
    daily_df = sketches.daily_customer_sketches(
        tickets(spark, data_dir, [customer_column()])
    )
    zone.publish(sketches.CUSTOMER_SKETCHES, daily_df)
    return sketches.customer_rollup(zone.read(sketches.CUSTOMER_SKETCHES))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's daily sales with its weekday, month and year baselines."""
    return forecasting.seasonal_factors(lines(spark, data_dir))


def forecast_daypart_revenue(
    spark: SparkSession, data_dir: str, start: datetime.date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual revenue by day and daypart."""
    return forecasting.forecast_daypart_revenue(tickets(spark, data_dir), start)


def forecast_product_demand(
    spark: SparkSession, data_dir: str, start: datetime.date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual unit sales for each product."""
    return forecasting.forecast_product_demand(lines(spark, data_dir), start)


def predict_missing_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's menu section from its name."""
    return sections.predict_missing_section(lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular customers into six segments by the menu sections they buy from."""
    return segments.customer_segments(lines(spark, data_dir, [customer_column()]))


def recommend_products(
    spark: SparkSession, data_dir: str, today: datetime.date = RECOMMENDATION_DATE
) -> DataFrame:
    """Recommend five products per customer that they had not bought before ``today``."""
    return recommendations.recommend_products(
        lines(spark, data_dir, [customer_column()]), today
    )


def predict_customer_return(
    spark: SparkSession, data_dir: str, today: datetime.date = RECOMMENDATION_DATE
) -> DataFrame:
    """Return known customers' purchase probability and outcome for the quarter from ``today``."""
    return returns.predict_returns(tickets(spark, data_dir, [customer_column()]), today)


def expense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense item with its spending category and the category total."""
    return expenses.expense_categories(read_export(spark, data_dir, "pos_expenses"))
