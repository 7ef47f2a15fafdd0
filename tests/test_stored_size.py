"""Test the on-disk size of published order lines. All orders are synthetic."""

from pyspark.sql.functions import explode, expr

from tests.comparing import assert_same_rows
from tillhouse.operators.sizing import input_bytes
from tillhouse.sources.layers import Layer


def test_repeated_order_level_values_add_little_storage(spark, tmp_path):
    orders = spark.range(5000, numPartitions=1).selectExpr(
        "pmod(xxhash64(id), 10000000) AS customer_id",
        "timestamp_seconds(1600000000 + pmod(hash(id), 2500000)) AS order_date",
    )
    line_number = explode(expr("sequence(0, pmod(hash(customer_id), 5))"))
    lines = orders.withColumn("line", line_number).drop("line")
    layer = Layer(spark, str(tmp_path / "layer"))
    stored_orders = layer.replace("orders", orders)
    stored_lines = layer.replace("lines", lines)
    assert input_bytes(stored_lines) < 1.25 * input_bytes(stored_orders)
    assert_same_rows(stored_lines, lines)
