"""Pairs, recommendations, subtotals and trailing profiles."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tidewater.operators.baskets import pair_counts
from tidewater.plans import products, products_sql, summaries, summaries_sql
from tidewater.plans.sales import FACT, current_lines
from tidewater.sources.files import read_table


def test_pairs_of_a_huge_basket_equal_brute_force(spark):
    pick = random.Random(1)
    baskets = {k: sorted(pick.sample(range(400), pick.randint(1, 6))) for k in range(300)} | {-1: list(range(400)), -2: [5]}
    rows = [(k, i) for k, items in baskets.items() for i in items] + [(None, 3), (4000, None)]
    got = pair_counts(spark.createDataFrame(rows, "b int, i int").repartition(4), "b", "i", block_items=32).collect()
    want = Counter(pair for items in baskets.values() for pair in combinations(items, 2))
    assert len(got) == len(want) and {(r.item_a, r.item_b): r.together for r in got} == want


def lines(spark, rows):
    """Made-up order lines: customer, product and day of the order."""
    return spark.createDataFrame(rows, "CustomerKey long, ProductKey long, day int").selectExpr(
        "CustomerKey", "ProductKey", "timestamp_ntz'2021-01-01' + make_interval(0, 0, 0, day) AS OrderDate").repartition(3)


def test_recommendations_are_the_best_of_all_products(spark):
    pick = random.Random(3)
    rows = [(c, min(int(pick.expovariate(0.08)), 59), pick.randint(0, 300)) for c in range(150) for _ in range(pick.randint(1, 12))]
    rows += [(999, p, p) for p in range(57)] + [(998, p, p) for p in range(60)] + [(5, 5, 1), (5, 5, 9), (None, 3, 1)]
    table = lines(spark, rows)
    got = products.recommend(table, leaders=20)
    bought = products.first_purchases(table)
    newest = {(r.CustomerKey, r.ProductKey): r.place for r in bought.collect()}
    pulls = {(r.ProductKey, r.follower): r.pull for r in products.followers(bought).collect()}
    customers = {c for c, _ in newest}
    share = Counter(p for _, p in newest)
    want = set()
    for c in customers:
        near = [p for (who, p), place in newest.items() if who == c and place <= products.NEARBY]
        scores = sorted((-round(n / len(customers) + sum(pulls.get((b, p), 0) for b in near), 12), p)
                        for p, n in share.items() if (c, p) not in newest)
        want |= {(c, k, p) for k, (_, p) in enumerate(scores[:10], 1)}
    assert {(r.CustomerKey, r["rank"], r.ProductKey) for r in got.collect()} == want


def test_what_is_often_bought_next_is_recommended(spark):
    # Everyone buys products 1 to 12; whoever buys 100 buys 101 next, except customer 0.
    rows = [(c, p, p) for c in range(300) for p in pick_three(c)] + [(c, 100, 50) for c in range(0, 300, 6)]
    rows += [(c, 101, 51) for c in range(6, 300, 6)]
    best = products.recommend(lines(spark, rows)).where("CustomerKey = 0 AND rank = 1").first()
    assert best.ProductKey == 101


def pick_three(seed):
    return random.Random(seed).sample(range(1, 13), 3)


def test_recommendations_keep_up_with_best_sellers(spark, data_root):
    fact = current_lines(read_table(spark, f"{data_root}/sf0.1", FACT)).select("CustomerKey", "ProductKey", "OrderDate")
    known = fact.where(f"OrderDate < timestamp_ntz'{products.CUTOFF}'").select("CustomerKey", "ProductKey").distinct().toPandas()
    later = fact.where(f"OrderDate >= timestamp_ntz'{products.CUTOFF}'").select("CustomerKey", "ProductKey").distinct().toPandas()
    mine = products.product_recommendations(spark, f"{data_root}/sf0.1").toPandas().groupby("CustomerKey")["ProductKey"].agg(set)
    order = known["ProductKey"].value_counts().reset_index().sort_values(["count", "ProductKey"], ascending=[False, True])["ProductKey"].tolist()
    had = known.groupby("CustomerKey")["ProductKey"].agg(set)
    eligible = hits = plain = 0
    for customer, group in later.groupby("CustomerKey")["ProductKey"]:
        wanted = (set(group) & set(order)) - had.get(customer, set(order))
        if wanted:
            eligible += 1
            hits += bool(wanted & mine[customer])
            plain += bool(wanted & set([p for p in order if p not in had[customer]][:10]))
    assert eligible >= 1000 and hits >= 0.9 * plain


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_trailing_profiles_are_near_the_exact_values(spark, data_root, dataset):
    got = {(r.month_key, r.months): r for r in summaries.trailing_sales_profiles(spark, f"{data_root}/{dataset}").collect()}
    want = duckdb_over(f"{data_root}/{dataset}").sql(summaries_sql.EXACT_TRAILING_PROFILES).fetchall()
    assert len(got) == len(want)
    for month, months, count, customers, p50, p90 in want:
        r = got[month, months]
        assert r.lines == count and r.customers_estimate == pytest.approx(customers, rel=0.05)
        assert r.p50 == pytest.approx(float(p50), rel=0.011) and r.p90 == pytest.approx(float(p90), rel=0.011)


def test_amounts_are_estimated_within_a_step(spark):
    values = ["0", "0.0001", "-0.0001", "0.0002", "1", "-1", "199.9900", "-3578.27", "999999999999999.9999", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(19,4)").alias("v"))
    for r in df.select("v", summaries.step_amount(summaries.amount_step(F.col("v"))).alias("e")).collect():
        assert r.e is None if r.v is None else r.e == pytest.approx(float(r.v), rel=0.011)


def test_a_new_load_renews_only_the_months_it_touches(spark, data_root, tmp_path):
    fact = read_table(spark, f"{data_root}/odd", FACT)
    last, before = (r.LoadedAt for r in fact.select("LoadedAt").distinct().orderBy(F.desc("LoadedAt")).limit(2).collect())
    store, whole = f"{tmp_path}/store", f"{tmp_path}/whole"
    summaries.renew_month_summaries(fact.where(F.col("LoadedAt") < F.lit(last)), store)
    files = lambda: {r.path for r in spark.read.format("binaryFile").load(f"{store}/*/*.parquet").select("path").collect()}
    old = files()
    summaries.renew_month_summaries(fact, store, loaded_after=str(before))
    kept = old & files()
    assert kept and old - kept
    summaries.renew_month_summaries(fact, whole)
    rows = lambda path: sorted(map(str, summaries.trailing_profiles(summaries.read_month_summaries(spark, path)).collect()))
    assert rows(store) == rows(whole)


def test_subtotals_equal_separate_aggregates(spark, data_root):
    got = summaries.sales_subtotals(spark, f"{data_root}/odd")
    assert got.select("grouped_by").distinct().count() == 16
    totals = got.groupBy("grouped_by").agg(F.sum("lines").alias("l"), F.sum("total_sales").alias("s"))
    assert totals.select("l", "s").distinct().count() == 1
    # A NULL country is a group of its own beside the subtotal over all countries.
    assert got.where("grouped_by = 'country' AND country IS NULL").count() == 1


def test_forecasts_are_no_worse_than_the_yearly_mean(spark, data_root):
    root = f"{data_root}/sf0.1"
    want = {(r[0], r[1]): (float(r[2]), float(r[3])) for r in duckdb_over(root).sql(products_sql.DEMAND_AND_YEARLY_MEAN).fetchall()}
    got = {(r.ProductKey, r.month_key): r.quantity for r in products.product_demand_forecast(spark, root).collect()}
    assert set(got) == set(want) and all(q >= 0 for q in got.values())
    assert sum(abs(got[k] - ordered) for k, (ordered, _) in want.items()) <= 1.1 * sum(abs(mean - ordered) for ordered, mean in want.values())


def test_forecast_months_run_over_the_year(spark):
    # Made-up lines: one product sells 4 a month, another was returned more often than sold.
    rows = [(1, 20200000 + 100 * m + 5, 4) for m in range(1, 12)] + [(2, 20201105, -3), (3, 20201205, 9)]
    got = products.forecast_demand(spark.createDataFrame(rows, "ProductKey long, OrderDateKey int, OrderQuantity int"), "202012").collect()
    assert {(r.ProductKey, r.month_key) for r in got} == {(p, m) for p in (1, 2) for m in ("202012", "202101", "202102")}
    assert {r.quantity for r in got if r.ProductKey == 1} == {4.0} and {r.quantity for r in got if r.ProductKey == 2} == {0.0}
