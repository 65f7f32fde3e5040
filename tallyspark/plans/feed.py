"""From raw feed rows to checked lines and typed purchases.

``feed_scan`` drops header rows, blank lines and repeated deliveries and
cleans outer white space.  ``parse_lines`` splits the six ';' lists of every
line and lists its faults with array functions, so checking a line needs
neither a shuffle nor a join.  ``rejected_lines`` lists those faults;
``accepted_lines`` keeps lines without any, and ``purchases`` unnests them
into one typed row per purchase.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.text import rstrip_ws, split_items, strip_ws
from tallyspark.model import FEED_TEXT_FIELDS

# Validation patterns for list items: a price is digits with an optional
# fraction, a quantity an optionally negative integer, a date eight digits.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
QUANTITY_PATTERN = r"^-?[0-9]+$"
DATE_PATTERN = r"^[0-9]{8}$"

# Whole lists whose items surely pass: quantities that fit a long, and days that
# every year has.  Other lists may still be right, which takes a look at each item.
_SURE_ITEMS = {
    "unit_prices": r"[0-9]++(?:\.[0-9]++)?+",
    "quantities": r"-?+[0-9]{1,18}+",
    "order_dates": r"[1-9][0-9]{3}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
                   r"|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31)",
}
SURE_LISTS = {field: rf"\A(?:{item};)*+{item}\z" for field, item in _SURE_ITEMS.items()}

# Item lists of a parsed line, in field order.
ITEM_LISTS = {
    "product_names": "_names",
    "product_categories": "_categories",
    "category_descriptions": "_descriptions",
    "unit_prices": "_prices",
    "quantities": "_quantities",
    "order_dates": "_dates",
}


def data_rows(feed: DataFrame) -> DataFrame:
    """Raw rows without header rows and blank lines."""
    blank = strip_ws(F.coalesce(F.col("name"), F.lit(""))) == ""
    for c in FEED_TEXT_FIELDS:
        if c != "name":
            blank = blank & F.col(c).isNull()
    return feed.where((F.col("line_no") != 0) & ~blank)


def cleaned(rows: DataFrame) -> DataFrame:
    """The columns of a data line, without nulls and outer white space."""
    texts = {c: F.coalesce(F.col(c), F.lit("")) for c in FEED_TEXT_FIELDS}
    texts["name"] = strip_ws(texts["name"])
    texts["order_dates"] = rstrip_ws(texts["order_dates"])
    return rows.select("feed_file", F.col("line_no").cast("long").alias("line_no"), "received_at",
                       *[text.alias(c) for c, text in texts.items()])


def feed_scan(feed: DataFrame) -> DataFrame:
    """One row per data line, in feed order (feed_file, then line_no).

    Of rows sharing feed_file and line_no, the copy received first is kept.
    The window below ranks copies of one line only, so its partitions hold
    a handful of rows each whatever the size of the feed.
    """
    first_copy = Window.partitionBy("feed_file", "line_no").orderBy("received_at")
    return cleaned(data_rows(feed).withColumn("_copy", F.row_number().over(first_copy)).where(F.col("_copy") == 1))


def _checks(item: Column) -> dict[str, Column]:
    """Whether a purchase has each fault, by reason; never null.

    ``item`` is the i-th element of the zipped lists; a list without an
    item i contributes a null field (split never yields null items).
    """
    missing = None
    for arr in list(ITEM_LISTS.values())[1:]:
        cond = item[arr].isNull()
        missing = cond if missing is None else (missing | cond)
    price, qty, date = item["_prices"], item["_quantities"], item["_dates"]
    bad_price = price.isNotNull() & ~price.rlike(PRICE_PATTERN)
    bad_qty = qty.isNotNull() & (
        ~qty.rlike(QUANTITY_PATTERN) | qty.try_cast(T.LongType()).isNull())
    bad_date = date.isNotNull() & (
        ~date.rlike(DATE_PATTERN) | F.try_to_date(date, "yyyyMMdd").isNull())
    return {"missing_item": missing, "bad_price": bad_price, "bad_quantity": bad_qty, "bad_date": bad_date}


def _faults_at(item: Column, i: Column) -> Column:
    """Faults of purchase i: array of (position, reason), reason null if none."""
    return F.array(*[F.struct(i.cast("long").alias("position"), F.when(cond, F.lit(reason)).alias("reason"))
                     for reason, cond in _checks(item).items()])


def parse_lines(scan: DataFrame) -> DataFrame:
    """Scanned lines with their purchases' items (``_items``) and ``_faults``.

    The six lists are split once and zipped into one array of structs, cut
    to the length of the product list: longer sibling lists are ignored and
    shorter ones leave null fields.  Each list expression is referenced once,
    so the optimizer cannot re-split a list for every item.  Most lines are
    found right by one look at each whole list; only the items of the others
    are checked one by one.
    """
    lists = scan.select(*scan.columns, *[split_items(f).alias(a) for f, a in ITEM_LISTS.items()])
    zipped = F.filter(F.arrays_zip(*[F.col(a) for a in ITEM_LISTS.values()]),
                      lambda s: s["_names"].isNotNull())
    items = lists.select(*scan.columns, zipped.alias("_items"))
    faults = F.filter(F.flatten(F.transform(F.col("_items"), _faults_at)),
                      lambda f: f["reason"].isNotNull())
    # A list that is too short lacks the last item.
    last = F.element_at("_items", -1)
    right = reduce(and_, [F.col(field).rlike(pattern) for field, pattern in SURE_LISTS.items()]
                   + [last[arr].isNotNull() for arr in ITEM_LISTS.values()])
    return items.withColumn("_faults", F.when(right, F.array()).otherwise(faults))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """One row per fault: feed_file, line_no, name, position, reason."""
    return (
        parsed.where(F.size("_faults") > 0)
        .select("feed_file", "line_no", "name", F.explode("_faults").alias("_f"))
        .select("feed_file", "line_no", "name",
                F.col("_f.position").alias("position"), F.col("_f.reason").alias("reason"))
        .distinct()
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines without any fault."""
    return parsed.where(F.size("_faults") == 0)


def purchases(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per purchase of the accepted lines.

    ``keep`` names extra line columns to carry.
    """
    exploded = accepted.select(
        "feed_file", "line_no", "name", "address", "city", "country", "region",
        *keep, F.posexplode("_items").alias("_pos", "_it"))
    return exploded.select(
        "feed_file", "line_no", F.col("_pos").cast("long").alias("pos"),
        "name", "address", "city", "country", "region",
        F.col("_it._names").alias("product_name"),
        F.col("_it._categories").alias("category"),
        F.col("_it._descriptions").alias("category_description"),
        F.col("_it._prices").try_cast("double").alias("unit_price"),
        F.col("_it._quantities").try_cast(T.LongType()).alias("quantity"),
        F.try_to_date(F.col("_it._dates"), "yyyyMMdd").alias("order_date"),
        *keep,
    )


FEED_LINES_COLUMNS = [
    "feed_file", "line_no", "pos", "name", "address", "city", "country", "region",
    "product_name", "category", "category_description", "unit_price", "quantity", "order_date",
]


def feed_lines(feed: DataFrame) -> DataFrame:
    """Accepted purchases of a raw feed, one typed row each."""
    return purchases(accepted_lines(parse_lines(feed_scan(feed)))).select(*FEED_LINES_COLUMNS)
