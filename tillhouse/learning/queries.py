"""Named queries that run the models against a data directory.

Models are trained on order lines before a cut-off. Those that can be evaluated on later lines append
their holdout metrics to the ops layer of the warehouse at `target` (a temporary one by default).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.learning.forecast import forecast_category_sales, evaluate_forecast
from tillhouse.learning.lapse import evaluate_lapse_scores, score_lapse_risk
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.value_clusters import cluster_customers
from tillhouse.on_demand import OnDemandTables
from tillhouse.plans.gold import REPORTING_DATE
from tillhouse.plans.warehouse import Warehouse

CUT_OFF = date(2024, 1, 1)
FORECAST_MONTHS = 7
MODEL_QUALITY = "model_quality"


def customer_value_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM).

    Customer segments reflect tenure, whereas these clusters reflect purchase behaviour.
    """
    return cluster_customers(OnDemandTables(spark, data_dir).sales(), as_of)


def customer_lapse_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Return each customer's probability of no purchase for six months, and the observed outcome.

    Used to target retention offers. The six months from the cut-off are held out for evaluation
    only.
    """
    warehouse = Warehouse.at(spark, target)
    sales = OnDemandTables(spark, data_dir).sales()
    scores = warehouse.gold.replace("lapse_scores", score_lapse_risk(sales, cut_off))
    _record_model_metrics(
        warehouse, "customer_lapse", cut_off, evaluate_lapse_scores(scores)
    )
    return scores


def category_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Return a seven-month sales forecast per category, with actuals and a flat baseline.

    Used for purchase planning. Combines each category's trend with global seasonality.
    """
    warehouse = Warehouse.at(spark, target)
    sales = OnDemandTables(spark, data_dir).sales_without_customers()
    predictions = forecast_category_sales(sales, cut_off, FORECAST_MONTHS)
    forecast = warehouse.gold.replace("category_forecast", predictions)
    _record_model_metrics(
        warehouse, "category_forecast", cut_off, evaluate_forecast(forecast)
    )
    return forecast


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend the top five active products for each customer.

    Products the customer has not purchased are ranked by popularity, weighted by the customer's
    category affinity.
    """
    tables = OnDemandTables(spark, data_dir)
    return recommend(tables.sales(), tables.dim_product, cut_off)


def _record_model_metrics(
    warehouse: Warehouse, model: str, cut_off: date, metrics: DataFrame
) -> None:
    now = timestamp_literal(utc_now())
    metadata = {"model": lit(model), "cut_off": lit(cut_off), "fitted_at": now}
    metric_rows = metrics.withColumns(metadata).unpivot(
        list(metadata), metrics.columns, "metric", "value"
    )
    warehouse.ops.append(MODEL_QUALITY, metric_rows)
