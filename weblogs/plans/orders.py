"""Orders: shop actions from the e-commerce text of hits, and orders that the two logs report differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblogs.plans.common import StoredTables
from weblogs.plans.hits_reports import hits_base
from weblogs.plans.visits_reports import MONEY, purchases, visits_base
from weblogs.session import job_folder, step_folder
from weblogs.sinks.orc import overwrite_days, read_days

ITEMS = T.StructType([
    T.StructField("watchID", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("counterID", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("position", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("quantity", T.LongType()),
])


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _is_array(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("ARRAY"), F.lit(False))


def _text(value: str, path: str) -> Column:
    return F.try_variant_get(F.col(value), path, "string")


def shop_objects(hits: DataFrame) -> DataFrame:
    """``hits`` with ``objects``, the JSON objects in ``ecommerce``; NULL if the text is neither an object nor a list of them."""
    value = F.try_parse_json("ecommerce")
    found = hits.withColumn("__value", value).withColumn("objects", F.when(
        _is_array(F.col("__value")), F.col("__value").try_cast("array<variant>")).when(
        _is_object(F.col("__value")), F.array("__value")))
    return found.withColumn("objects", F.when(F.forall("objects", _is_object), F.col("objects"))).drop("__value")


def shop_items(hits: DataFrame) -> DataFrame:
    """One row per product of every shop action, from hits with their ``objects``.

    An action without products gives one row whose product columns are NULL.
    Numbers may be written as text; what is no number is NULL.
    """
    actions = hits.select("watchID", "date", "counterID", F.explode("objects").alias("object")).select(
        "watchID", "date", "counterID", F.explode(F.col("object").try_cast("map<string,variant>")).alias("action", "body")
    ).where(_is_object(F.col("body")))
    listed = F.try_variant_get("body", "$.products", "variant")
    products = F.when(_is_array(listed), listed.try_cast("array<variant>"))
    items = actions.select("*", F.posexplode_outer(products).alias("at", "product"))
    number = _text("product", "$.quantity").try_cast("decimal(38,10)")
    return items.select(
        "watchID", "date", "counterID", "action",
        _text("body", "$.actionField.id").alias("order_id"),
        _text("body", "$.actionField.revenue").try_cast(MONEY).alias("revenue"),
        (F.col("at") + 1).alias("position"),
        _text("product", "$.id").alias("product_id"),
        _text("product", "$.name").alias("name"),
        _text("product", "$.price").try_cast(MONEY).alias("price"),
        F.when(number == F.floor(number), number.try_cast("long")).alias("quantity"),
    )


def load_items(hits: DataFrame, table: str, unreadable: str) -> DataFrame:
    """Write the shop actions of ``hits`` as a table by date, and hits with other text to ``unreadable``.

    ``hits``: ``watchID, date, counterID, ecommerce``.  Each text of a hit counts once.
    """
    texts = hits.where("ecommerce IS NOT NULL").groupBy("watchID", "ecommerce").agg(
        F.min("date").alias("date"), F.min("counterID").alias("counterID"))
    found = shop_objects(texts)
    found.where("objects IS NULL").drop("objects").write.mode("overwrite").parquet(unreadable)
    overwrite_days(shop_items(found).select(*ITEMS.fieldNames()), table)
    return read_days(hits.sparkSession, table, ITEMS)


def load_hits_ecommerce_items(spark: SparkSession, folder: str | StoredTables) -> DataFrame:
    """Shop actions and their products, from the e-commerce text that hits carry, as a table by date."""
    table = step_folder(spark, "shop-items") if isinstance(folder, StoredTables) else job_folder(spark, folder, "shop_items")
    return load_items(hits_base(spark, folder, ["counterID", "ecommerce"]), table, f"{table}_unreadable")


def compare_orders(items: DataFrame, bought: DataFrame) -> DataFrame:
    """Every order of either log with its greatest revenue in each, and whether they agree.

    ``items``: rows of :func:`shop_items`; ``bought``: ``counterID, purchase_id, revenue``
    of visits.  Missing revenue counts as 0; a missing site is a site of its own.
    """
    nothing = F.lit(None).cast(MONEY)
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    hits = items.where("action = 'purchase' AND order_id != ''").select(
        "counterID", "order_id", revenue.alias("hits_revenue"), nothing.alias("visits_revenue"))
    visits = bought.select(
        "counterID", F.col("purchase_id").alias("order_id"), nothing.alias("hits_revenue"), revenue.alias("visits_revenue"))
    orders = hits.unionByName(visits).groupBy("counterID", "order_id").agg(
        F.max("hits_revenue").alias("hits_revenue"), F.max("visits_revenue").alias("visits_revenue"))
    status = (F.when(F.col("visits_revenue").isNull(), "hits_only").when(F.col("hits_revenue").isNull(), "visits_only")
              .when(F.col("hits_revenue") == F.col("visits_revenue"), "match").otherwise("differs"))
    return orders.withColumn("status", status)


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that one log lost or reports differently, beside those on which hits and visits agree."""
    lists = ["purchaseID", "purchaseRevenue", "purchaseCurrency"]
    bought = purchases(visits_base(spark, folder, ["counterID", *lists], quoted=lists), "counterID")
    return compare_orders(load_hits_ecommerce_items(spark, folder), bought)
