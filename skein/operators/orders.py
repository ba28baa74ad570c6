"""Order-line analytics: listings, totals, rule checks, key match counts and
menu price lookups, all over whole tables of requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MENU_BROADCAST_ROWS = 1_000_000


def _menu_side(menu: DataFrame) -> DataFrame:
    """The menu is broadcast only when its row count is within the limit."""
    return F.broadcast(menu) if menu.count() <= MENU_BROADCAST_ROWS else menu


def filter_orders(lines: DataFrame, user: str, item: str = "", min_quantity: int = 1) -> DataFrame:
    """A user's lines with quantity >= ``min_quantity`` (zero quantities are
    never listed); an empty ``item`` means any item.  Exact text matches."""
    cond = ((F.col("user_id") == F.lit(user)) & F.col("quantity").isNotNull()
            & (F.col("quantity") >= F.lit(min_quantity)) & (F.col("quantity") > 0))
    if item != "":
        cond = cond & (F.col("food_item") == F.lit(item))
    return lines.filter(cond)


def order_totals(lines: DataFrame, order: str = "food_order_id") -> DataFrame:
    """Per order: line count, lines with a quantity, and sum of quantity x price."""
    return lines.groupBy(order).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("quantity").alias("counted"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast("bigint")
        .alias("total"))


def validate_rows(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per (line, broken rule): quantity missing or negative, user
    missing or blank, item not on the menu (exact text)."""
    known = _menu_side(menu.select(F.col("food_item").alias("_item")).distinct()
                       .withColumn("_known", F.lit(True)))
    checked = lines.join(known, lines.food_item == known._item, "left")

    def err(field: str, cond: Column, error: str) -> Column:
        return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(error).alias("error")))

    errors = F.array_compact(F.array(
        err("quantity", F.col("quantity").isNull(), "missing"),
        err("quantity", F.col("quantity") < 0, "negative"),
        err("user_id", F.col("user_id").isNull() | (F.trim(F.col("user_id")) == ""), "missing"),
        err("food_item", F.col("_known").isNull(), "unknown_item"),
    ))
    return checked.select("id", F.inline(errors))


def match_counts(lines: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """For each line, how many lines share all of ``keys`` (itself included);
    0 when any key part is NULL.

    Counts come from one aggregation with map-side partial counts, joined
    back on the keys; a hot key is handled by adaptive skew-join splitting.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    counts = lines.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    return (lines.join(counts, keys, "left")
            .select(id_col, F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def price_lookup(requests: DataFrame, menu: DataFrame, body_col: str = "body") -> DataFrame:
    """Answer JSON request bodies naming a ``foodItem`` with its menu price.

    ``outcome`` is 'price' with the price, 'unknown_item' when the item is
    not on the menu, or 'bad_request' when the body is not a JSON object with
    a string ``foodItem``.
    """
    named = F.try_variant_get(F.try_parse_json(body_col), "$.foodItem", "variant")
    parsed = requests.withColumn("_named", named).withColumn(
        "_item_name", F.when(F.schema_of_variant("_named") == "STRING",
                             F.try_variant_get("_named", "$", "string")))
    item = F.col("_item_name")
    prices = _menu_side(menu.groupBy(F.col("food_item").alias("_item"))
                        .agg(F.min("price").alias("_price")))
    joined = parsed.join(prices, item == F.col("_item"), "left")
    outcome = (F.when(item.isNull(), "bad_request")
               .when(F.col("_price").isNull(), "unknown_item").otherwise("price"))
    return joined.select(*requests.columns, item.alias("food_item"), outcome.alias("outcome"),
                         F.when(outcome == "price", F.col("_price")).alias("price"))


def expand_order_lines(baskets: DataFrame, menu: DataFrame, order_col: str = "food_order_id",
                       item_cols: list[str] | None = None) -> DataFrame:
    """One priced line per menu item in each basket.

    ``baskets`` has one row per order and one quantity column per menu item
    (named as the item); each quantity becomes a line priced from the menu
    with that item's own quantity.
    """
    items = item_cols or [c for c in baskets.columns if c != order_col]
    long = baskets.unpivot([order_col], items, "food_item", "quantity")
    prices = _menu_side(menu.select("food_item", "price"))
    return long.join(prices, "food_item", "left").select(order_col, "food_item", "quantity",
                                                         "price")
