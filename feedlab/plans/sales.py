"""Retail transactions: raw headerless lines to filtered statistics, city totals and
customer enrichment.

A transaction is a line of at least nine comma-separated fields
``txnid,txndate,custid,amount,category,product,city,state,spentby`` (extras ignored). The
amount is a decimal number or null, by one rule for all reports. Customer activity is skewed, so every per-customer step aggregates
map-side before it shuffles or joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.text import decimal_number, normalize_upper, split_fields
from feedlab.operators import aggregates, filters, joins, layout, ranking, sets, sketches
from feedlab.operators.columns import evaluate_once
from feedlab.session import checkpoint_dir, job_dir
from feedlab.sinks import files as file_sinks
from feedlab.sources.lines import read_lines

TXN_TABLE = "txn_lines"
TXN_FIELDS = ["txnid", "txndate", "custid", "amount", "category", "product", "city", "state", "spentby"]
CUSTOMER_FIELDS = ["custid", "fname", "lname", "age", "prof"]
# Fee subtracted from an amount by exact payment type; other types have no fee defined.
PAYMENT_FEES = {"credit": 2, "cash": 0}
# Exact type in which a fee is taken off an amount that fits it.
AMOUNT_DECIMAL = "decimal(38,10)"
TUPLE_FIELDS = ["txnid", "txndate", "custid", "category", "city"]


def transactions(lines: DataFrame) -> DataFrame:
    """Transactions of a txn line table: line_id, the nine text fields (the amount's as
    ``amount_text``) and ``amount`` (double)."""
    split = evaluate_once(lines.select("line_id", "value"), {"__f": split_fields(F.col("value"))})
    txns = split.filter(F.size("__f") >= len(TXN_FIELDS))
    cols = {n: F.get(F.col("__f"), i) for i, n in enumerate(TXN_FIELDS)}
    out = txns.select("line_id", *[c.alias(n) for n, c in cols.items()])
    out = out.withColumnRenamed("amount", "amount_text")
    return out.withColumn("amount", decimal_number("amount_text"))


def customer_lines(lines: DataFrame) -> DataFrame:
    """Customer records of the party file on the line path: exactly five text fields."""
    split = evaluate_once(lines.select("value"), {"__f": split_fields(F.col("value"))})
    split = split.filter(F.size("__f") == len(CUSTOMER_FIELDS))
    return split.select(*[F.get(F.col("__f"), i).alias(n) for i, n in enumerate(CUSTOMER_FIELDS)])


def txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transactions of the transaction line table."""
    return transactions(read_lines(spark, tables_dir, TXN_TABLE))


def is_exercise_or_jump() -> F.Column:
    """Category contains EXERCISE or product starts with JUMP, ignoring case, no trimming."""
    return filters.contains_or_prefix("category", "EXERCISE", "product", "JUMP")


def with_net_amount(df: DataFrame) -> DataFrame:
    """Add ``fee`` by payment type and ``net_amount`` = amount - fee (null if either is null)."""
    out = joins.lookup_literal_map(df, "spentby", PAYMENT_FEES, "fee")
    exact = F.when(F.col("amount").isNotNull(), F.col("amount_text").try_cast(AMOUNT_DECIMAL)) - F.col("fee")
    return out.withColumn("net_amount", F.coalesce(exact.cast("double"), F.col("amount") - F.col("fee")))


def exercise_jump_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercise-category or jump-product transactions in 2, 3 or 6 partitions by volume."""
    picked = txns(spark, tables_dir).filter(is_exercise_or_jump()).select("line_id", "txnid", "category", "product")
    return layout.repartition_by_volume(picked)


def california_cash_stats(spark: SparkSession, tables_dir: str, state: str = "California",
                          spentby: str = "cash") -> DataFrame:
    """Sum, count, min, max, mean and sums above 20 and 30 of one state's cash amounts."""
    rows = filters.filter_equality(txns(spark, tables_dir), equal={"state": state, "spentby": spentby})
    stats = aggregates.summary_stats(rows, "amount", thresholds=[20, 30])
    cols = ["total", "cnt", "min_amount", "max_amount", "mean_amount", "sum_above_20", "sum_above_30"]
    return stats.select(*[F.col(c).cast("double" if c != "cnt" else "long").alias(c) for c in cols])


def txn_minus_exercise_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (txnid, txndate, custid, category, city) tuples never seen on an
    exercise-or-jump transaction."""
    flagged = txns(spark, tables_dir).withColumn("__ex", is_exercise_or_jump())
    return sets.distinct_minus(flagged, "__ex", TUPLE_FIELDS)


def city_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total transaction amount per city (exact city text)."""
    out = aggregates.sum_by_key(txns(spark, tables_dir), "city", "amount", out="total_amount")
    return out.withColumn("total_amount", F.col("total_amount").cast("double"))


def city_max_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest transaction amount per city."""
    out = aggregates.max_by_key(txns(spark, tables_dir), "city", "amount", out="max_amount")
    return out.withColumn("max_amount", F.col("max_amount").cast("double"))


def city_txn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of transactions per city, unpriced ones included."""
    return aggregates.count_by_key(txns(spark, tables_dir), "city", out="txns")


def payment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of transactions per exact payment type text."""
    return aggregates.count_by_key(txns(spark, tables_dir), "spentby", out="txns")


def txn_net_of_fee(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amount minus the payment-type fee per transaction, also written as text lines
    ``(txnid,txndate,net_amount)``, replacing earlier output."""
    checkpoint_dir(spark)
    net = with_net_amount(txns(spark, tables_dir))
    rows = net.select("line_id", "txnid", "txndate", "net_amount").checkpoint()
    file_sinks.write_text(rows, out_dir or job_dir(spark, "txn_net_of_fee", tables_dir),
                          ["txnid", "txndate", "net_amount"], sep=",", parens=True)
    return rows


def customer_professions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(custid, prof) of every five-field customer line of the party file."""
    return customer_lines(read_lines(spark, tables_dir, "party_lines")).select("custid", "prof")


def txn_customer_profession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its customer's profession (the greatest one listed for the id),
    null when the customer is unknown; the row count equals the transaction count."""
    t = txns(spark, tables_dir).select("line_id", "txnid", "spentby", "custid")
    out = joins.join_broadcast_lookup(t, customer_professions(spark, tables_dir), "custid", "prof")
    return out.select("line_id", "txnid", "spentby", "prof")


def customer_txn_amounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(custid, amount text) per transaction and matching customer line, also written as
    ``custid~amount`` text, replacing earlier output."""
    t = txns(spark, tables_dir).select("custid", "amount_text")
    cust = customer_lines(read_lines(spark, tables_dir, "party_lines")).select("custid")
    rows = joins.join_with_multiplicity(t, cust, "custid", "custid", "inner")
    rows = rows.select("custid", F.col("amount_text").alias("amount")).checkpoint()
    file_sinks.write_text(rows, out_dir or job_dir(spark, "customer_txn_amounts", tables_dir), ["custid", "amount"], sep="~")
    return rows


def txn_category_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the category trimmed and upper-cased."""
    t = txns(spark, tables_dir)
    return t.select("line_id", "txnid", "txndate", "custid", F.col("amount_text").alias("amount"),
                    normalize_upper("category").alias("category"))


def txn_spentby_without_red(spark: SparkSession, tables_dir: str, substring: str = "red") -> DataFrame:
    """Transactions whose payment type does not contain ``substring`` (case-sensitive)."""
    rows = filters.filter_not_contains(txns(spark, tables_dir), "spentby", substring)
    return rows.select("line_id", "txnid", "spentby")


def txn_no_credit_field(spark: SparkSession, tables_dir: str, value: str = "credit") -> DataFrame:
    """Lines of any width none of whose whole fields equals ``value``."""
    lines = read_lines(spark, tables_dir, TXN_TABLE).select("line_id", "value")
    split = evaluate_once(lines, {"fields": split_fields(F.col("value"))}).select("line_id", "fields")
    return filters.filter_no_field_equals(split, value)


def txn_amount_above_threshold(spark: SparkSession, tables_dir: str, threshold: float = 20) -> DataFrame:
    """Transactions whose amount is strictly above ``threshold``."""
    rows = filters.filter_threshold(txns(spark, tables_dir), "amount", threshold)
    return rows.select("line_id", "txnid", "amount")


def txn_sample_with_replacement(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 110) -> DataFrame:
    """Exactly ``k`` seeded draws with replacement over all transactions."""
    return ranking.sample_with_replacement(txns(spark, tables_dir), k, seed, "line_id", ["line_id", "txnid", "amount"])


def profession_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and total amount per customer profession (unknown customers under null).

    Transactions are summed per customer id first, so a very active customer is one row in
    the join."""
    per_customer = txns(spark, tables_dir).groupBy("custid").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total"))
    with_prof = joins.join_broadcast_lookup(per_customer, customer_professions(spark, tables_dir), "custid", "prof")
    out = with_prof.groupBy("prof").agg(F.sum("txns").alias("txns"), F.sum("total").alias("total_amount"))
    return out.withColumn("total_amount", F.col("total_amount").cast("double"))


def city_net_spend_after_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the total amount after the payment-type fee and the count of transactions
    without a net amount (unknown fee or amount)."""
    net = with_net_amount(txns(spark, tables_dir))
    out = net.groupBy("city").agg(F.sum("net_amount").alias("net_total"),
                                  F.count_if(F.col("net_amount").isNull()).alias("unpriced"))
    return out.withColumn("net_total", F.col("net_total").cast("double"))


def monthly_state_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and total amount per state and calendar month (txndate read as MM-dd-yyyy)."""
    t = txns(spark, tables_dir)
    month = F.date_format(F.try_to_date(F.col("txndate"), "MM-dd-yyyy"), "yyyy-MM")
    out = t.groupBy("state", month.alias("month")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"))
    return out.withColumn("total_amount", F.col("total_amount").cast("double"))


def approx_amount_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of amounts per state (rank error <= 0.01%)."""
    return sketches.approx_quantiles(txns(spark, tables_dir), "amount", [0.25, 0.5, 0.75, 0.99],
                                     ["p25", "p50", "p75", "p99"], group=["state"], accuracy=10_000)


def _amount_figures() -> list[F.Column]:
    """Transactions, and total, least, greatest and mean of their non-null amounts."""
    figures = {"total_amount": F.sum, "min_amount": F.min, "max_amount": F.max, "mean_amount": F.avg}
    return [F.count(F.lit(1)).alias("txns"), *[f("amount").alias(name) for name, f in figures.items()]]


def run_sales_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The sales report from one parse of the transaction lines: one row per (report, item) with the
    figures of ``_amount_figures``.

    Reports are ``city``, ``spentby`` and ``profession`` over all transactions, and
    ``california_cash``, a single row. Writes, replacing earlier output: ``net_of_fee`` (text
    ``(txnid,txndate,net_amount)``) and ``customer_amounts`` (text ``custid~amount``).
    """
    checkpoint_dir(spark)
    columns = ["txnid", "txndate", "custid", "city", "state", "spentby", "amount_text", "amount"]
    customers = customer_lines(read_lines(spark, tables_dir, "party_lines")).select("custid", "prof")
    t = joins.join_broadcast_lookup(txns(spark, tables_dir).select(*columns), customers, "custid", "prof").checkpoint()
    reports = [t.groupBy(F.col(c).alias("item")).agg(*_amount_figures()).withColumn("report", F.lit(name))
               for name, c in (("city", "city"), ("spentby", "spentby"), ("profession", "prof"))]
    cash = filters.filter_equality(t, equal={"state": "California", "spentby": "cash"})
    reports.append(cash.agg(*_amount_figures()).withColumns({"item": F.lit(None).cast("string"), "report": F.lit("california_cash")}))
    file_sinks.write_text(with_net_amount(t), f"{out_dir}/net_of_fee", ["txnid", "txndate", "net_amount"], sep=",", parens=True)
    amounts = joins.join_with_multiplicity(t.select("custid", "amount_text"), customers.select("custid"), "custid", "custid", "inner")
    file_sinks.write_text(amounts, f"{out_dir}/customer_amounts", ["custid", "amount_text"], sep="~")
    return sets.union_all(*reports).select("report", "item", "txns", "total_amount", "min_amount", "max_amount", "mean_amount")


def sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per city, payment type and customer profession, and of cash sales in California."""
    return run_sales_reports(spark, tables_dir, job_dir(spark, "sales_report", tables_dir))


# Products of one customer that are paired up in one task.
BASKET_PART = 500


def bought_together(txns: DataFrame) -> DataFrame:
    """How many customers bought both products of a pair, and how much more often than chance (lift).

    Repeat purchases count once. A customer with many products is split: each part of the products is
    paired with all of them in a task of its own.
    """
    bought = txns.where("custid <> '' and product <> ''").select("custid", "product").distinct()
    sizes = bought.groupBy("custid").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).alias("parts"))
    checkpoint_dir(txns.sparkSession)
    bought = bought.join(sizes, "custid").checkpoint()
    one = bought.select("custid", F.pmod(F.xxhash64("product"), F.col("parts")).alias("part"), F.col("product").alias("product_a"))
    other = bought.select("custid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("product").alias("product_b"))
    pairs = one.join(other, ["custid", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = sizes.count()
    for side in ("a", "b"):
        pairs = pairs.join(joins.broadcast_if_small(buyers.select(F.col("product").alias(f"product_{side}"), F.col("buyers").alias(side))), f"product_{side}")
    lift = F.col("customers").cast("double") * everyone / (F.col("a").cast("double") * F.col("b"))
    return pairs.select("product_a", "product_b", "customers", lift.alias("lift"))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that the same customers buy, with the number of customers and the lift."""
    return bought_together(txns(spark, tables_dir))


def stopped_customers(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers by state and month, and the list of those without any later transaction.

    The first result has state, month, active, stopped and stopped_share, without the last month of
    all; the second custid, state and month. A customer's state in a month is that of the month's last
    transaction.
    """
    day = F.try_to_date("txndate", "MM-dd-yyyy")
    dated = txns.where("custid <> ''").select("custid", normalize_upper("state").alias("state"), F.when(F.col("txndate").rlike(r"^\d{2}-\d{2}-\d{4}$"), day).alias("day"), "txnid").where("day is not null")
    months = dated.groupBy("custid", F.date_format("day", "yyyy-MM").alias("month")).agg(F.max(F.struct("day", "txnid", "state"))["state"].alias("state"))
    checkpoint_dir(txns.sparkSession)
    months = months.checkpoint()
    last = months.agg(F.max("month")).first()[0]
    ends = months.groupBy("custid").agg(F.max_by("state", "month").alias("state"), F.max("month").alias("month")).where(F.col("month") < F.lit(last))
    active = months.where(F.col("month") < F.lit(last)).groupBy("state", "month").agg(F.count(F.lit(1)).alias("active"))
    stopped = ends.groupBy("state", "month").agg(F.count(F.lit(1)).alias("stopped"))
    report = active.join(stopped, ["state", "month"], "left").withColumn("stopped", F.coalesce("stopped", F.lit(0).cast("long")))
    return report.select("state", "month", "active", "stopped", (F.col("stopped") / F.col("active")).alias("stopped_share")), ends.select("custid", "state", "month")


def customer_churn_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose transactions stop, per state and month; writes the list of customers to call."""
    report, calls = stopped_customers(txns(spark, tables_dir))
    file_sinks.write_csv(calls, job_dir(spark, "customer_call_list", tables_dir))
    return report
