"""Food-shop jobs over ``food_orders`` and ``food_items``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import orders as O
from skein.session import cut_lineage, work_path
from skein.sources.tables import read_table, write_table


def user_order_listing(spark: SparkSession, data_dir: str, user: str = "guest", item: str = "",
                       min_quantity: int = 1) -> DataFrame:
    """A user's listed lines (quantity above zero and at least the minimum), optionally one item."""
    lines = read_table(spark, data_dir, "food_orders")
    return O.filter_orders(lines, user, item, min_quantity).select(
        "id", "food_order_id", "food_item", "price", "quantity")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: lines, lines with a quantity, and the sum of quantity times price."""
    return O.order_totals(read_table(spark, data_dir, "food_orders"))


def validate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of every stored line, written as a table."""
    out = O.validate_rows(read_table(spark, data_dir, "food_orders"),
                          read_table(spark, data_dir, "food_items"))
    path = work_path(spark, "order_violations")
    write_table(out, path)
    return spark.read.parquet(path)


def order_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, how many lines share its user and item (0 when either is NULL)."""
    return O.match_counts(read_table(spark, data_dir, "food_orders"), ["user_id", "food_item"])


def place_orders(forms: DataFrame, menu: DataFrame, table_dir: str | None = None) -> DataFrame:
    """Turn order forms (``food_order_id``, ``user_id``, ``quantities`` by item id) into
    priced lines, one for each item on the form, and append them to the table at
    ``table_dir`` (a new one if none is given).

    A form with a missing or negative quantity is rejected whole; the quarantine beside
    the table names the item and the reason.  Names and prices come from the menu."""
    spark = forms.sparkSession
    out = table_dir or work_path(spark, "placed_orders")
    wrong = F.filter(F.map_entries("quantities"), lambda e: e["value"].isNull() | (e["value"] < 0))
    checked = forms.withColumn("_wrong", wrong)
    rejects = checked.select("food_order_id", F.inline("_wrong")).select(
        "food_order_id", F.concat(F.lit("quantity of item "), "key").alias("field"),
        F.when(F.isnull("value"), "missing").otherwise("negative").alias("reason"))
    write_table(rejects, f"{out}/rejects", mode="append")
    lines = (checked.filter(F.size("_wrong") == 0)
             .select("food_order_id", "user_id", F.explode("quantities").alias("item_id", "quantity"))
             .join(menu.select(F.col("id").alias("item_id"), "food_item", "price"), "item_id")
             .select("food_order_id", "item_id", "user_id", "food_item", "price", "quantity"))
    lines = cut_lineage(lines)
    write_table(lines, f"{out}/orders", mode="append")
    return lines


USER_ORDER_LISTING_SQL = (
    "SELECT id, food_order_id, food_item, price, quantity FROM food_orders "
    "WHERE user_id = 'guest' AND quantity IS NOT NULL AND quantity >= 1 AND quantity > 0")

ORDER_TOTALS_SQL = (
    "SELECT food_order_id, count(*) AS lines, count(quantity) AS counted, "
    "COALESCE(sum(quantity * price), 0)::BIGINT AS total FROM food_orders GROUP BY 1")

VALIDATE_ORDER_ROWS_SQL = (
    "SELECT id, 'quantity', 'missing' FROM food_orders WHERE quantity IS NULL UNION ALL "
    "SELECT id, 'quantity', 'negative' FROM food_orders WHERE quantity < 0 UNION ALL "
    "SELECT id, 'user_id', 'missing' FROM food_orders WHERE user_id IS NULL OR trim(user_id) = '' "
    "UNION ALL SELECT id, 'food_item', 'unknown_item' FROM food_orders o WHERE NOT EXISTS "
    "(SELECT 1 FROM food_items m WHERE m.food_item = o.food_item)")

ORDER_MATCH_COUNTS_SQL = (
    "SELECT a.id, (SELECT count(*) FROM food_orders b WHERE b.user_id = a.user_id "
    "AND b.food_item = a.food_item) AS matches FROM food_orders a")
