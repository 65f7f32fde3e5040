"""Loads: building the store from a feed, merging a feed into a store, and
running the report suite, each writing its tables.

Nothing is ever overwritten in place.  A full load writes its tables to a
folder of its own run and a merge only writes the rows it adds; one appended
record then publishes them.  Readers follow the latest record, so they see the
tables before or after a load, never in between.

A load that was stopped is resumed by the next one with the same feed: it
keeps the steps that its run finished and redoes the rest.  A finished load
run again starts over.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import full_name
from tallyspark.model import STORE_TABLES, Store, read_parts, table_path
from tallyspark.operators.dense_ids import assign_dense_ids
from tallyspark.operators.keymap import key_map
from tallyspark.operators.lookup import required
from tallyspark.plans import feed as feedplan
from tallyspark.plans import keymaps, normalize, quality, reports
from tallyspark.sources.store import read_back, staged, write_table

# Built table name -> store table it becomes.
BUILT_TABLES = {
    "region": "region_dim",
    "country": "country_dim",
    "customer": "customer_dim",
    "product_category": "category_dim",
    "product": "product_dim",
    "order_detail": "order_detail",
}
LOAD_OUTPUTS = [*BUILT_TABLES, "rejected_lines"]


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose after a step (for drills)."""


def table_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` twice in replace mode to ``path`` and read it back."""
    write_table(df, path, "overwrite")
    write_table(df, path, "overwrite")
    return read_back(df.sparkSession, path, like=df)


def adhoc_sql(spark: SparkSession, store: Store, sql_text: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the store tables, registered under their names.

    ``args`` binds named parameters (``:name``) so callers never splice
    values into the text.
    """
    store.register_views()
    return spark.sql(sql_text, args=args) if args else spark.sql(sql_text)


# Runs and steps ---------------------------------------------------------------------

RUN_SCHEMA = "seq bigint, run string, feed string, finished boolean"
STEP_SCHEMA = "step string, rows bigint"


def _records(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The small log at ``path``: a handful of records per load."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _record(spark: SparkSession, path: str, schema: str, *values) -> None:
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").json(path)


def _content(feed: DataFrame) -> str:
    """Row count and hash sum of a feed: equal for equal rows in any order and any files."""
    row = feed.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def run_full_load(spark: SparkSession, feed: DataFrame, out_dir: str,
                  stop_after: str | None = None) -> DataFrame:
    """Load a raw feed into the six tables under ``out_dir``; report their row counts.

    Steps, each writing one table: the checked lines (shared by every
    build), rejected_lines, region, country, customer, product_category,
    product, order_detail.  Later steps read earlier tables back.  The new
    tables take the place of earlier ones once all are written and audited.
    ``stop_after`` names a step after whose write the load stops, as if killed
    before recording it.
    """
    content = _content(feed)
    last = max(_records(spark, f"{out_dir}/_runs", RUN_SCHEMA), key=lambda r: r["seq"], default=None)
    if last and not last["finished"] and last["feed"] == content:
        run = last["run"]
    else:
        run = f"run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        _record(spark, f"{out_dir}/_runs", RUN_SCHEMA, time.time_ns(), run, content, False)
    folder = f"{out_dir}/{run}"
    done = {r["step"]: r["rows"] for r in _records(spark, f"{folder}/_steps", STEP_SCHEMA)}

    def step(name: str, build: Callable[[], DataFrame], path: str | None = None) -> None:
        if name not in done:
            rows = write_table(build(), path or f"{folder}/{name}")
            if stop_after == name:
                raise LoadInterrupted(name)
            _record(spark, f"{folder}/_steps", STEP_SCHEMA, name, rows)
            done[name] = rows

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    step("checked_lines", lambda: feedplan.parse_lines(feedplan.feed_scan(feed)), f"{folder}/_work/checked_lines")
    parsed = table("_work/checked_lines")
    accepted = feedplan.accepted_lines(parsed)
    bought = feedplan.purchases(accepted)
    step("rejected_lines", lambda: feedplan.rejected_lines(parsed))
    step("region", lambda: normalize.build_region(accepted))
    step("country", lambda: normalize.build_country(accepted, table("region")))
    step("customer_lines", lambda: normalize.customer_lines(accepted, table("country")), f"{folder}/_work/customer_lines")
    step("customer", lambda: table("_work/customer_lines").select(*normalize.CUSTOMER_COLUMNS))
    step("product_category", lambda: normalize.build_product_category(bought))
    step("product", lambda: normalize.build_product(bought, table("product_category")))
    step("order_detail", lambda: normalize.build_order_detail(bought, table("_work/customer_lines"), table("product")))
    bad = quality.integrity_audit(_built_store(spark, folder)).where(F.col("violations") > 0).collect()
    if bad:
        raise RuntimeError(f"integrity audit failed on the built tables: {bad}")
    _record(spark, f"{out_dir}/_runs", RUN_SCHEMA, time.time_ns(), run, content, True)
    return spark.createDataFrame([(name, int(done[name])) for name in LOAD_OUTPUTS], "table_name string, rows bigint")


def _built_store(spark: SparkSession, folder: str) -> Store:
    return Store(**{
        store_name: read_back(spark, f"{folder}/{built}").select(
            *[F.col(f.name).cast(f.dataType) for f in STORE_TABLES[store_name][0]])
        for built, store_name in BUILT_TABLES.items()
    })


def load_built_store(spark: SparkSession, out_dir: str) -> Store:
    """The store formed by the six tables of the latest finished load into ``out_dir``."""
    finished = [r for r in _records(spark, f"{out_dir}/_runs", RUN_SCHEMA) if r["finished"]]
    if not finished:
        raise FileNotFoundError(f"no finished load in {out_dir}")
    return _built_store(spark, f"{out_dir}/{max(finished, key=lambda r: r['seq'])['run']}")


# Report suite ------------------------------------------------------------------------

def report_frames(store: Store, name: str, sums: reports.Sums | None = None) -> dict[str, DataFrame]:
    """The eleven sales reports; ``name`` is the customer of the first two, the others may read ``sums``."""
    return {
        "customer_order_lines": reports.customer_order_lines(store, name),
        "customer_total": reports.customer_total(store, name),
        "customer_totals": reports.customer_totals(store, sums),
        "region_totals": reports.region_totals(store, sums),
        "country_totals": reports.country_totals(store, sums),
        "country_rank_in_region": reports.country_rank_in_region(store, sums),
        "top_country_per_region": reports.top_country_per_region(store, sums),
        "customer_quarterly_sales": reports.customer_quarterly_sales(store, sums),
        "top_customers_per_quarter": reports.top_customers_per_quarter(store, sums),
        "monthly_sales_rank": reports.monthly_sales_rank(store, sums),
        "max_days_without_order": reports.max_days_without_order(store, sums),
    }


def run_report_suite(spark: SparkSession, store: Store, out_dir: str, name: str,
                     parallel_jobs: int = 4, sums: DataFrame | None = None) -> DataFrame:
    """Write every report to ``out_dir/<report>`` (replacing earlier output); report row counts.

    The order lines are added up once, unless ``sums`` brings their daily sums
    along, and those once more per quarter, customer and country.  The
    reports are independent, so their jobs are submitted from a few threads
    at once and share the cluster instead of queueing one by one.
    """
    days = staged(reports.daily_sums(store.order_detail, store.product_dim), "daily_sums") if sums is None else sums
    quarters = staged(reports.quarter_sums(days.where("priced > 0")), "quarter_sums")
    customers = staged(reports.customer_sums(quarters), "customer_sums")
    countries = staged(reports.country_sums(store, customers), "country_sums")
    frames = report_frames(store, name, reports.Sums(days, quarters, customers, countries))
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = dict(zip(frames, pool.map(
            lambda item: write_table(item[1], f"{out_dir}/{item[0]}"), frames.items())))
    return spark.createDataFrame([(r, counts[r]) for r in frames], "report string, rows bigint")


def run_feed_to_reports(spark: SparkSession, feed: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Load the feed into tables under ``out_dir/tables``, then report over them."""
    run_full_load(spark, feed, f"{out_dir}/tables")
    store = load_built_store(spark, f"{out_dir}/tables")
    return run_report_suite(spark, store, f"{out_dir}/reports", name)


# Incremental merge -----------------------------------------------------------------

# Each commit lists the folders that together make up each table.
COMMIT_SCHEMA = "seq bigint, tables map<string, array<string>>"
LOADED_LINES = "_loaded_lines"
# Order lines per customer and day, and the lines that wait for their product.
DAILY_SUMS, UNPRICED = "_daily_sums", "_unpriced_lines"


def _folders(spark: SparkSession, store_dir: str) -> dict[str, list[str]]:
    """The folders of each table at the latest commit; of a plain store, its tables."""
    last = max(_records(spark, f"{store_dir}/_commits", COMMIT_SCHEMA), key=lambda r: r["seq"], default=None)
    return dict(last["tables"]) if last else {name: [table_path(store_dir, name)] for name in STORE_TABLES}


def open_store(spark: SparkSession, store_dir: str) -> tuple[Store, DataFrame | None]:
    """The store at ``store_dir`` and the feed lines merged into it, if it records them."""
    folders = _folders(spark, store_dir)
    store = Store(**{name: read_parts(spark, folders[name], name) for name in STORE_TABLES})
    return store, spark.read.parquet(*folders[LOADED_LINES]) if LOADED_LINES in folders else None


def _publish(spark: SparkSession, store_dir: str, out_dir: str, read: dict[str, list[str]], folders: dict[str, list[str]]) -> None:
    """Record ``folders`` as the new state of the tables, unless another load has changed what this one ``read``."""
    if _folders(spark, store_dir) != read:
        raise RuntimeError(f"another load has changed {store_dir}; run this one again")
    _record(spark, f"{out_dir}/_commits", COMMIT_SCHEMA, time.time_ns(), folders)


def _add(batch: str, folders: dict[str, list[str]], name: str, rows: DataFrame) -> tuple[DataFrame, int]:
    """Write a table's new rows with a batch; return them as written, and how many."""
    path = f"{batch}/{name}"
    count = write_table(rows, path)
    if count:
        folders[name] = [*folders.get(name, []), path]
    return rows.sparkSession.read.schema(rows.schema).parquet(path), count


def _not_loaded(feed: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """The feed without lines that an earlier load took in."""
    if loaded is None:
        return feed
    known = loaded.join(feed.select("feed_file").distinct(), "feed_file", "left_semi")
    return feed.join(known, ["feed_file", "line_no"], "left_anti")


def _new_ids(new_rows: DataFrame, order_by: list, id_col: str, existing: DataFrame) -> DataFrame:
    """Dense ids for ``new_rows`` starting above the highest id in ``existing``."""
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return assign_dense_ids(new_rows, order_by, id_col).withColumn(id_col, F.col(id_col) + F.lit(top))


def _add_sums(batch: str, folders: dict[str, list[str]], new_lines: DataFrame, old_lines: DataFrame, products: DataFrame) -> None:
    """Add a batch's order lines to the daily sums; the first time, all lines.

    Lines without a product wait aside.  Once a batch brings their product they are
    added as well: they were counted before, but had no amount.
    """
    known = products.select("product_id")
    waiting = new_lines.limit(0)
    if DAILY_SUMS not in folders:
        new_lines = new_lines.unionByName(old_lines)
    elif UNPRICED in folders:
        waiting = new_lines.sparkSession.read.schema(new_lines.schema).parquet(*folders[UNPRICED])
    counted = new_lines.withColumn("_new", F.lit(1)).unionByName(waiting.join(known, "product_id", "left_semi").withColumn("_new", F.lit(0)))
    _add(batch, folders, DAILY_SUMS, reports.daily_sums(counted, products, F.col("_new")))
    folders.pop(UNPRICED, None)
    _add(batch, folders, UNPRICED, new_lines.unionByName(waiting).join(known, "product_id", "left_anti").select(*new_lines.columns))


def run_merge_and_report(spark: SparkSession, feed: DataFrame, store_dir: str, out_dir: str, reports_dir: str, name: str) -> DataFrame:
    """Merge a feed into the store and write the eleven reports from sums that the merge adds to.

    Returns each report's row count and the total of its amounts.
    """
    run_incremental_load(spark, feed, store_dir, out_dir, keep_sums=True)
    store, _ = open_store(spark, out_dir)
    kept = _folders(spark, out_dir).get(DAILY_SUMS)
    sums = spark.read.parquet(*kept) if kept else None
    counts = {r["report"]: r["rows"] for r in run_report_suite(spark, store, reports_dir, name, sums=sums).collect()}
    totals = []
    for report in counts:
        written = spark.read.parquet(f"{reports_dir}/{report}")
        amount = next((c for c in written.columns if c in ("Total", "CountryTotal")), None)
        total = F.lit(None) if amount is None else F.sum(F.col(amount).cast("decimal(38,2)"))
        totals.append(written.agg(F.lit(report).alias("report"), total.cast("double").alias("total")))
    found = {r["report"]: r["total"] for r in reduce(DataFrame.unionByName, totals).collect()}
    return spark.createDataFrame([(r, n, found[r]) for r, n in counts.items()], "report string, rows bigint, total double")


def run_incremental_load(spark: SparkSession, feed: DataFrame, store_dir: str, out_dir: str, keep_sums: bool = False) -> DataFrame:
    """Merge a feed as a new batch into the store at ``store_dir``, publishing to ``out_dir``.

    Existing rows keep their ids and values, except that a category in the
    feed takes the description of its last purchase.  New regions,
    countries, categories and product triples are added by exact name; every
    accepted line adds a customer and every purchase an order line, resolved
    against the merged tables.  Lines merged before are skipped, so a repeated
    batch adds nothing and a file that goes on later loses nothing.  Rejected
    lines are quarantined with the batch.  Only new rows are written, and the
    small category table.  With ``keep_sums``, or if the store has them, the sums
    that reports read are published with the tables.
    """
    read = _folders(spark, store_dir)
    folders = dict(read)
    base, loaded = open_store(spark, store_dir)
    parsed, accepted, bought = normalize.prepare_feed(_not_loaded(feed, loaded))
    batch = f"{out_dir}/batch-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    added: dict[str, int] = {}

    def add(name: str, rows: DataFrame) -> DataFrame:
        written, added[name] = _add(batch, folders, name, rows)
        return written

    new_regions = accepted.select("region").distinct().join(base.region_dim, "region", "left_anti")
    regions = base.region_dim.unionByName(add("region_dim", _new_ids(new_regions, ["region"], "region_id", base.region_dim)
                                              .select("region_id", "region")))
    first_region = accepted.groupBy("country").agg(F.min_by("region", F.struct("feed_file", "line_no")).alias("region"))
    new_countries = first_region.join(base.country_dim.select("country"), "country", "left_anti") \
        .join(key_map(regions, "region", "region_id"), "region").select("country", "region_id")
    countries = base.country_dim.unionByName(add("country_dim", _new_ids(
        new_countries, ["country"], "country_id", base.country_dim).select("country_id", "country", "region_id")))

    # Categories: new ones added, present ones take the feed's last description.
    last_desc = bought.groupBy("category").agg(
        F.max_by("category_description", F.struct("feed_file", "line_no", "pos")).alias("_desc"))
    updated = base.category_dim.join(last_desc, "category", "left").select(
        "category_id", "category", F.coalesce("_desc", "category_description").alias("category_description"))
    new_cats = last_desc.join(base.category_dim.select("category"), "category", "left_anti") \
        .select("category", F.col("_desc").alias("category_description"))
    categories_before = base.category_dim.count()
    folders["category_dim"] = []
    categories = add("category_dim", updated.unionByName(
        _new_ids(new_cats, ["category"], "category_id", base.category_dim)
        .select("category_id", "category", "category_description")))
    added["category_dim"] -= categories_before

    triples = bought.select("product_name", "unit_price", "category").distinct() \
        .join(key_map(categories, "category", "category_id"), "category").select("product_name", "unit_price", "category_id")
    triple = ["product_name", "unit_price", "category_id"]
    new_products = triples.join(base.product_dim.select(*triple), triple, "left_anti")
    products = base.product_dim.unionByName(add("product_dim", _new_ids(
        new_products, triple, "product_id", base.product_dim).select("product_id", *triple)))

    # Every accepted line adds a customer with an id above all earlier ones, so
    # the highest id of a line's name is always one of these.
    top_customer = base.customer_dim.agg(F.max("customer_id")).first()[0] or 0
    split = normalize.customer_lines(accepted, key_map(countries, "country", "country_id"))
    new_customers = split.withColumn("customer_id", F.col("customer_id") + F.lit(top_customer))
    add("customer_dim", new_customers.select(*normalize.CUSTOMER_COLUMNS))
    top_order = base.order_detail.agg(F.max("order_id")).first()[0] or 0
    new_lines = add("order_detail", normalize.build_order_detail(bought, new_customers, products)
                    .withColumn("order_id", F.col("order_id") + F.lit(top_order)))
    if keep_sums or DAILY_SUMS in folders:
        _add_sums(batch, folders, new_lines, base.order_detail, products)

    add(LOADED_LINES, parsed.select("feed_file", "line_no"))
    write_table(feedplan.rejected_lines(parsed), f"{batch}/_rejected_lines")
    before = {name: df.count() for name, df in base.tables().items()}
    _publish(spark, store_dir, out_dir, read, folders)
    return spark.createDataFrame([(name, before[name], added[name], before[name] + added[name]) for name in STORE_TABLES],
                                 "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


# Strict order load -------------------------------------------------------------------

class UnknownKeys(ValueError):
    """Purchases name categories, customers or products that the store lacks; ``keys`` lists them."""

    def __init__(self, keys: DataFrame) -> None:
        first = keys.orderBy("first_file", "first_line", "kind", "key").first()
        super().__init__(f"unknown {first['kind']} {first['key']!r}, first in {first['first_file']} line {first['first_line']}; "
                         f"no order line was written")
        self.keys = keys


UNKNOWN_SCHEMA = "kind string, key string, purchases bigint, first_file string, first_line bigint"


def unknown_keys(bought: DataFrame, store: Store) -> DataFrame:
    """Category, customer and product names of purchases that the store lacks, and where each comes first.

    Purchases are counted per name before the lookup, so a name on very many of them costs one row per task.
    """
    named = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("key")) for kind, col in
                                (("category", "category"), ("customer", "name"), ("product", "product_name"))])).alias("_k")
    asked = bought.select("feed_file", "line_no", named).groupBy("_k.kind", "_k.key").agg(
        F.count(F.lit(1)).alias("purchases"), F.min(F.struct("feed_file", "line_no")).alias("_first"))
    known = reduce(DataFrame.unionByName, [df.select(F.lit(kind).alias("kind"), name.alias("key")) for kind, df, name in (
        ("category", store.category_dim, F.col("category")), ("product", store.product_dim, F.col("product_name")),
        ("customer", store.customer_dim, full_name("first_name", "last_name")))])
    return asked.join(known, ["kind", "key"], "left_anti").select(
        "kind", "key", "purchases", F.col("_first.feed_file").alias("first_file"), F.col("_first.line_no").alias("first_line"))


def run_strict_order_load(spark: SparkSession, feed: DataFrame, store_dir: str, out_dir: str) -> int:
    """Append a feed's purchases to the order lines of a store, all of them or none; return how many.

    Every category, customer and product must be in the store already, else
    ``UnknownKeys`` is raised and the order lines stay as they are.  New lines
    take the ids of the store's key maps and order ids above the highest one.
    Rejected feed lines are quarantined in either case.  Lines of an earlier
    load are skipped, so a repeated feed adds nothing.
    """
    read = _folders(spark, store_dir)
    base, loaded = open_store(spark, store_dir)
    parsed, _, bought = normalize.prepare_feed(_not_loaded(feed, loaded))
    batch = f"{out_dir}/batch-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    write_table(feedplan.rejected_lines(parsed), f"{batch}/_rejected_lines")
    if write_table(unknown_keys(bought, base), f"{batch}/_unknown_keys"):
        raise UnknownKeys(spark.read.schema(UNKNOWN_SCHEMA).parquet(f"{batch}/_unknown_keys"))

    owners, products = keymaps.customer_key_map(base.customer_dim), keymaps.product_key_map(base.product_dim)
    # One lookup per feed line, not per purchase: a common name stays a small group.
    lines = required(bought.select("feed_file", "line_no", "name").distinct(), owners, "name", "customer_id", "customer").drop("name")
    resolved = required(bought.join(lines, ["feed_file", "line_no"]), products, "product_name", "product_id", "product")
    orders = _new_ids(resolved.select("feed_file", "line_no", "pos", "customer_id", "product_id", "order_date", "quantity"),
                      ["customer_id", "feed_file", "line_no", "pos"], "order_id", base.order_detail)
    folders = dict(read)
    lines, added = _add(batch, folders, "order_detail", orders.select("order_id", "customer_id", "product_id", "order_date", "quantity"))
    _add(batch, folders, LOADED_LINES, parsed.select("feed_file", "line_no"))
    if DAILY_SUMS in folders:
        _add_sums(batch, folders, lines, base.order_detail, base.product_dim)
    _publish(spark, store_dir, out_dir, read, folders)
    return added
