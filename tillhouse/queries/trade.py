"""Queries for financial reporting, daily time series and staffing."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.labels import PAYMENT_CLASSES
from tillhouse.operators import daily, finance, staffing
from tillhouse.queries.inputs import INPUT_CTES_SQL, tickets, trimmed_sql, valid_tickets
from tillhouse.sources.exports import read_export


def expense_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all expense items by total spend."""
    return finance.expense_ranking(read_export(spark, data_dir, "pos_expenses"))


EXPENSE_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY total DESC) AS position,
    total / nullif(sum(total) OVER (), 0) AS share
FROM (
    SELECT {trimmed_sql("item")} AS item, count(*) AS entries, coalesce(sum(total), 0) AS total
    FROM pos_expenses GROUP BY 1)"""


def monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, VAT, discounts, tips and revenue growth ratios."""
    return finance.monthly_ledger(tickets(spark, data_dir))


MONTHLY_LEDGER_SQL = f"""{INPUT_CTES_SQL},
ledger AS (
    SELECT year, month, count(*) AS transacciones, sum(total) AS ingresos, sum(iva) AS iva,
        sum(descuento) AS descuentos, sum(propina) AS propinas
    FROM transactions WHERE fecha IS NOT NULL GROUP BY 1, 2)
SELECT this.*, this.ingresos / nullif(last_month.ingresos, 0) AS vs_previous_month,
    this.ingresos / nullif(last_year.ingresos, 0) AS vs_previous_year
FROM ledger this
LEFT JOIN ledger last_month
    ON last_month.year * 12 + last_month.month + 1 = this.year * 12 + this.month
LEFT JOIN ledger last_year ON last_year.year + 1 = this.year AND last_year.month = this.month"""


def weekly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly revenue by payment class for settlement reconciliation."""
    return finance.weekly_payment_mix(tickets(spark, data_dir))


_PAYMENT_CLASS_REVENUE_SQL = ", ".join(
    f"sum(if(metodo_pago_clean = '{name}', total, 0)) AS {name.lower()}"
    for name in PAYMENT_CLASSES
)
WEEKLY_PAYMENT_MIX_SQL = f"""{INPUT_CTES_SQL}
SELECT isoyear(fecha)::INT AS iso_year, week, date_trunc('week', fecha)::DATE AS week_start,
    {_PAYMENT_CLASS_REVENUE_SQL}, sum(total) AS ingresos
FROM transactions WHERE fecha IS NOT NULL GROUP BY 1, 2, 3"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over year, month, daypart, payment class and sale type."""
    return finance.sales_cube(tickets(spark, data_dir))


SALES_CUBE_SQL = f"""{INPUT_CTES_SQL}
SELECT grouping(year, month, franja_horaria, metodo_pago_clean, tipo_venta)::INT AS level,
    year, month, franja_horaria, metodo_pago_clean, tipo_venta,
    count(*) AS transacciones, sum(total) AS ingresos, avg(total) AS ticket_promedio
FROM transactions GROUP BY CUBE (year, month, franja_horaria, metodo_pago_clean, tipo_venta)
HAVING count(*) > 0"""


def daily_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series with rolling and year-to-date totals."""
    return daily.rolling_revenue(tickets(spark, data_dir))


DAILY_ROLLING_REVENUE_SQL = f"""{INPUT_CTES_SQL}
SELECT *, sum(ingresos) OVER (ORDER BY fecha ROWS 6 PRECEDING) AS ingresos_7d,
    sum(ingresos) OVER (ORDER BY fecha ROWS 27 PRECEDING) AS ingresos_28d,
    sum(ingresos) OVER (PARTITION BY year(fecha) ORDER BY fecha) AS ingresos_ytd
FROM (
    SELECT fecha, ingresos IS NOT NULL AS is_open, coalesce(ingresos, 0) AS ingresos
    FROM (
        SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
        FROM days)
    LEFT JOIN days USING (fecha))"""


def weekend_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue on weekends and weekdays using Welch's t-test."""
    return daily.weekend_effect(tickets(spark, data_dir))


WEEKEND_EFFECT_SQL = f"""{INPUT_CTES_SQL}
SELECT * EXCLUDE (a, b), (weekend_mean - weekday_mean) / nullif(sqrt(a + b), 0) AS t_statistic,
    (a + b) ** 2 / nullif(a * a / (weekend_days - 1) + b * b / (weekday_days - 1), 0)
        AS degrees_of_freedom
FROM (
    SELECT count(weekend) AS weekend_days, count(workday) AS weekday_days,
        avg(weekend) AS weekend_mean, avg(workday) AS weekday_mean,
        var_samp(weekend) / count(weekend) AS a, var_samp(workday) / count(workday) AS b
    FROM (
        SELECT if(isodow(fecha) > 5, ingresos, NULL) AS weekend,
            if(isodow(fecha) > 5, NULL, ingresos) AS workday
        FROM days))"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies by comparing each trading day's revenue with a same-weekday baseline."""
    return daily.revenue_anomalies(tickets(spark, data_dir))


DAILY_REVENUE_ANOMALIES_SQL = f"""{INPUT_CTES_SQL}
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
    WHEN ingresos >= 2 * baseline THEN 'high'
    WHEN ingresos <= baseline / 2 THEN 'low' ELSE 'normal' END AS flag
FROM (
    SELECT this.fecha, this.ingresos, count(earlier.fecha)::INT AS history_days,
        if(history_days >= 4, median(earlier.ingresos::DOUBLE), NULL) AS baseline
    FROM days this LEFT JOIN days earlier
        ON isodow(this.fecha) = isodow(earlier.fecha)
        AND this.fecha - earlier.fecha BETWEEN 7 AND 56
    GROUP BY 1, 2)"""


def staffing_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and peak demand by day of the week and hour."""
    return staffing.staffing_heatmap(tickets(spark, data_dir))


STAFFING_HEATMAP_SQL = f"""{INPUT_CTES_SQL}
SELECT day_of_week, hora, sum(n)::BIGINT AS transacciones, sum(total) AS ingresos, trading_days,
    sum(n) / trading_days AS tickets_per_day, max(n) AS peak_tickets,
    first(fecha ORDER BY n DESC, fecha) AS peak_date
FROM (
    SELECT fecha, day_of_week, hora, count(*) AS n, sum(total) AS total
    FROM transactions WHERE hora IS NOT NULL GROUP BY ALL)
JOIN (SELECT dayname(fecha) AS day_of_week, count(*) AS trading_days FROM days GROUP BY 1)
    USING (day_of_week)
GROUP BY day_of_week, hora, trading_days"""


def service_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order duration percentiles by sale type and daypart."""
    return staffing.service_time_percentiles(
        staffing.timed_tickets(valid_tickets(spark, data_dir))
    )


SERVICE_TIME_PERCENTILES_SQL = f"""{INPUT_CTES_SQL}
SELECT * EXCLUDE (sorted), sorted[(timed * 50 + 99) // 100] AS p50,
    sorted[(timed * 90 + 99) // 100] AS p90, sorted[(timed * 99 + 99) // 100] AS p99
FROM (
    SELECT tipo_venta, franja_horaria, count(*) AS tickets, count(lasted) AS timed,
        avg(lasted) AS mean_minutes, list(lasted ORDER BY lasted) AS sorted
    FROM (
        SELECT *,
            if(closed_at >= opened_at, date_diff('minute', opened_at, closed_at), NULL) AS lasted
        FROM transactions)
    GROUP BY 1, 2)"""


def open_orders_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open orders per day."""
    return staffing.open_orders_peak(
        staffing.timed_tickets(valid_tickets(spark, data_dir))
    )


OPEN_ORDERS_PEAK_SQL = f"""{INPUT_CTES_SQL}
SELECT moment::DATE AS fecha, max(orders) AS peak_orders,
    first(hour(moment) * 60 + minute(moment) ORDER BY orders DESC, moment)::INT AS peak_minute,
    count(*)::INT AS busy_minutes
FROM (
    SELECT moment, count(*) AS orders
    FROM (
        SELECT unnest(range(opened_at, closed_at, INTERVAL 1 MINUTE)) AS moment FROM transactions
        WHERE date_diff('minute', opened_at, closed_at) BETWEEN 1 AND 1440)
    GROUP BY 1)
GROUP BY 1"""


def operator_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cashier's tickets into shifts, with revenue and tips per shift."""
    return staffing.operator_shifts(
        staffing.timed_tickets(valid_tickets(spark, data_dir))
    )


OPERATOR_SHIFTS_SQL = f"""{INPUT_CTES_SQL},
gaps AS (
    SELECT *, opened_at - lag(opened_at) OVER (PARTITION BY cashier ORDER BY opened_at) AS gap
    FROM (SELECT *, {trimmed_sql("operador")} AS cashier FROM transactions)
    WHERE cashier IS NOT NULL AND opened_at IS NOT NULL)
SELECT cashier AS operador, min(opened_at) AS shift_start, max(opened_at) AS shift_end,
    count(*) AS transacciones, sum(total) AS ingresos, sum(descuento) AS descuentos,
    sum(propina) AS propinas
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 240 MINUTE)
        OVER (PARTITION BY cashier ORDER BY opened_at) AS shift
    FROM gaps)
GROUP BY cashier, shift"""
