"""When new customers come back, and what they buy next."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.model import Store
from tallyspark.plans.reports import customer_geography


def time_to_second_order(store: Store) -> DataFrame:
    """Share of a region's new customers who have ordered again within n days.

    Customers with a single order day are still waiting: they count in
    ``waiting`` for as long as they have waited, so the share (one minus the
    product of the shares that kept waiting at each length) is not too low
    for the latest ones.  A region has at most one row per day of the calendar.
    """
    first_two = store.order_detail.groupBy("customer_id").agg(
        F.slice(F.array_sort(F.collect_set("order_date")), 1, 2).alias("_days"))
    last = store.order_detail.agg(F.max("order_date").alias("_last"))
    until = F.coalesce(F.get("_days", F.lit(1)), F.col("_last"))
    waits = first_two.crossJoin(F.broadcast(last)).select(
        "customer_id", F.datediff(until, F.get("_days", F.lit(0))).cast("long").alias("days"), (F.size("_days") == 2).alias("_back"))
    per = waits.join(customer_geography(store), "customer_id").groupBy("region", "days").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_back").alias("returned"))
    region = Window.partitionBy("region")
    per = per.withColumn("waiting", F.sum("_n").over(region.orderBy(F.desc("days")))).where("returned > 0")
    kept = F.product(1 - F.col("returned") / F.col("waiting")).over(region.orderBy("days"))
    return per.select("region", "days", "waiting", "returned", (1 - kept).alias("share_back")).orderBy("region", "days")


# A purchase as one number: the product's place, then the day, counted from before the first date there is.
DAY_BITS, FIRST_DAY = 22, 719_529


def _count_followers(batches: Iterator[pd.DataFrame], sequences: list[tuple[int, ...]]) -> Iterator[pd.DataFrame]:
    """How many customers of the batches follow each sequence of product places.

    Sequences with a common start go through it together.  Only the earliest day on which
    a customer completes a start matters: every later purchase continues it.
    """
    tree: dict = {}
    for i, sequence in enumerate(sequences):
        node = tree
        for item in sequence[:-1]:
            node = node.setdefault(item, {})
        node[sequence[-1]] = i
    counts = np.zeros(len(sequences), np.int64)
    for batch in batches:
        n = len(batch)
        codes = np.concatenate(batch["bought"].to_numpy())
        owner = np.repeat(np.arange(n), batch["bought"].map(len))
        days = (1 << DAY_BITS) - 1
        bought = np.append(np.sort(((codes >> DAY_BITS) * n + owner) << DAY_BITS | codes & days), -1)
        todo = [(tree, np.arange(n), np.zeros(n, np.int64))]
        while todo:
            node, who, done = todo.pop()
            for item, longer in node.items():
                wanted = item * n + who
                at = bought[np.searchsorted(bought[:-1], wanted << DAY_BITS | done, side="right")]
                follows = at >> DAY_BITS == wanted
                if not isinstance(longer, dict):
                    counts[longer] += np.count_nonzero(follows)
                elif follows.any():
                    todo.append((longer, who[follows], at[follows] & days))
    some = np.flatnonzero(counts)
    yield pd.DataFrame({"sequence": some, "customers": counts[some]})


def purchase_sequences(store: Store, least_share: float = 0.01) -> DataFrame:
    """Products that at least ``least_share`` of the customers buy one after the other, on different days.

    Sequences grow by one product at a time, and only those are tried whose shorter parts
    are all frequent.  The tasks count followers, so no customer's sequences are
    written or shuffled; what comes back is one count per sequence.
    """
    lines = store.order_detail
    least = max(1, math.ceil(least_share * lines.select("customer_id").distinct().count() - 1e-9))
    ones = lines.select("customer_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")) \
        .where((F.col("customers") >= least) & F.col("product_id").isNotNull()).orderBy("product_id").collect()
    products = [r["product_id"] for r in ones]
    places = lines.sparkSession.createDataFrame(list(enumerate(products)), "place long, product_id long")
    code = F.shiftleft("place", DAY_BITS) + F.unix_date("order_date") + FIRST_DAY
    bought = lines.where("customer_id IS NOT NULL AND order_date IS NOT NULL").join(F.broadcast(places), "product_id") \
        .groupBy("customer_id").agg(F.collect_set(code).alias("bought")).select("bought").checkpoint(eager=True)

    frequent, found = {(i,): r["customers"] for i, r in enumerate(ones)}, []
    while frequent:
        by_start = defaultdict(list)
        for s in frequent:
            by_start[s[:-1]].append(s[-1])
        tried = [(*s, item) for s in frequent for item in by_start[s[1:]]
                 if all((*s[:i], *s[i + 1:], item) in frequent for i in range(len(s)))]
        counts = bought.mapInPandas(lambda batches, tried=tried: _count_followers(batches, tried), "sequence long, customers long") \
            .groupBy("sequence").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= least).collect()
        longer = {tried[r["sequence"]]: r["customers"] for r in counts}
        found += [([products[i] for i in s], n, n / frequent[s[:-1]]) for s, n in longer.items()]
        frequent = longer
    return lines.sparkSession.createDataFrame(found, "products array<bigint>, customers bigint, confidence double") \
        .orderBy(F.desc("customers"), "products")
