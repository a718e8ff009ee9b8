"""Queries on identified customers: RFM scores, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customers
from tillhouse.queries.inputs import INPUT_CTES_SQL, tickets
from tillhouse.sources.exports import read_export


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value."""
    return customers.customer_rfm(
        tickets(spark, data_dir, [customers.customer_column()])
    )


def _quintile_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RFM_SQL = f"""{INPUT_CTES_SQL}
SELECT *, {_quintile_score_sql("recency_days DESC")} AS r_score, {_quintile_score_sql("frequency")} AS f_score,
    {_quintile_score_sql("monetary")} AS m_score
FROM (
    SELECT buyer AS customer, ((SELECT max(fecha) FROM days) - max(fecha))::INT AS recency_days,
        count(*) AS frequency, sum(total) AS monetary
    FROM transactions WHERE fecha IS NOT NULL AND buyer IS NOT NULL GROUP BY 1)"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-purchase month."""
    return customers.customer_cohorts(
        tickets(spark, data_dir, [customers.customer_column()])
    )


CUSTOMER_COHORTS_SQL = f"""{INPUT_CTES_SQL},
visits AS (
    SELECT *, date_trunc('month', min(fecha) OVER (PARTITION BY buyer))::DATE AS cohort
    FROM transactions WHERE fecha IS NOT NULL AND buyer IS NOT NULL)
SELECT cohort, date_diff('month', cohort, fecha)::INT AS months_since,
    count(DISTINCT buyer) AS customers, cohort_size, customers / cohort_size AS retention,
    sum(total) AS ingresos
FROM visits JOIN (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM visits GROUP BY 1)
    USING (cohort)
GROUP BY 1, 2, 4"""


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group email addresses and phone numbers that belong to the same customer or household."""
    return customers.customer_identity(read_export(spark, data_dir, "pos_tickets"))
