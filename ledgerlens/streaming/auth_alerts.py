"""Stepped-up authentication alerts, raised batch by batch.

Every micro-batch is judged by what came before it. Two rules need to know the
customer: see ``customer_watch``. For the others, small summaries are written
under the batch's id: sums per location and day, and amount sums per day. A
replayed batch replaces its own summaries and alerts and reads none of later
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double
from ledgerlens.operators.joins import lookup_join
from ledgerlens.streaming.customer_watch import customer_alerts
from ledgerlens.streaming.runner import read_batches, run_to_end, write_batch

ALERTS = "rule string, customer_id string, transaction_id string, event_time timestamp_ntz, value double"


def auth_alerts(
    stream: DataFrame,
    folder: str,
    *,
    min_transactions: int = 100,
    risk_threshold: float = 0.1,
    z_threshold: float = 3.0,
    max_per_hour: int = 10,
) -> DataFrame:
    """Alerts over a transaction stream, written after each batch.

    The stream is read by two queries, with one checkpoint each: that of the
    customers' rules writes under ``folder/customers``, the other under ``folder/alerts``.

    * ``high_risk_location``: on the days before, the location had at least
      ``min_transactions`` transactions and this fraud rate or more (value: the rate);
    * ``unusual_amount``: the amount's z-score against all amounts of the days
      before exceeds ``z_threshold`` (value: the score);
    * ``velocity_breach``: once per customer and clock hour, when it passes
      ``max_per_hour`` transactions (value: their number; no transaction id);
    * ``new_category``: the first transaction in a merchant category of a
      customer who has an earlier one.

    Nulls make a rule false. Returns the alerts of all batches so far: rule,
    customer_id, transaction_id, event_time and value.
    """
    spark = stream.sparkSession
    # A batch is read several times, each time with all its columns: a place in the order of arrival is costly.
    stream = stream.select("transaction_id", "customer_id", "transaction_date", "amount", "merchant_category", "location", "fraud_flag")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("transaction_date IS NOT NULL").withColumn("day", F.to_date("transaction_date"))
        risky = _risky_locations(rows, f"{folder}/locations", batch_id, min_transactions, risk_threshold)
        usual = _usual_amounts(rows, f"{folder}/amounts", batch_id)
        write_batch(_row_alerts(rows, risky, usual, z_threshold), f"{folder}/alerts", batch_id)

    def process_customers(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/customers", batch_id)

    run_to_end(stream, process, f"{folder}/checkpoint")
    run_to_end(customer_alerts(stream, max_per_hour), process_customers, f"{folder}/customers-checkpoint")
    none = spark.createDataFrame([], ALERTS)
    return read_batches(spark, f"{folder}/alerts", none).unionByName(read_batches(spark, f"{folder}/customers", none)).drop("batch_id")


def _summaries(own: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Keep a batch's summary; returns those of all batches up to it."""
    write_batch(own, path, batch_id)
    return read_batches(own.sparkSession, path, own).where(F.col("batch_id") <= batch_id)


def _risky_locations(rows: DataFrame, path: str, batch_id: int, least: int, threshold: float) -> DataFrame:
    """Location, day and fraud rate up to the day before, where that marks a risk."""
    fraud = clean_double("fraud_flag")
    own = rows.where("location IS NOT NULL").groupBy("location", "day").agg(
        F.count("transaction_id").alias("n"), F.sum(fraud).alias("frauds"), F.count(fraud).alias("judged")
    )
    daily = _summaries(own, path, batch_id).groupBy("location", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "frauds", "judged")]
    )
    before = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.try_divide(F.sum("frauds").over(before), F.sum("judged").over(before))
    known = daily.select("location", "day", F.sum("n").over(before).alias("n"), rate.alias("location_rate"))
    return known.where((F.col("n") >= least) & (F.col("location_rate") >= threshold)).drop("n")


def _usual_amounts(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Mean and sample standard deviation of all amounts before each day."""
    x = clean_double("amount")
    own = rows.groupBy("day").agg(F.count(x).alias("n"), F.sum(x).alias("total"), F.sum(x * x).alias("squares"))
    daily = _summaries(own, path, batch_id).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    # One row per calendar day, so a single task can hold them.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select("day", *[F.sum(c).over(before).alias(c) for c in ("n", "total", "squares")])
    mean = F.try_divide("total", "n")
    spread = F.try_divide(F.col("squares") - F.col("total") * mean, F.col("n") - 1)
    return sums.select("day", mean.alias("mean"), F.sqrt(F.greatest(spread, F.lit(0.0))).alias("std"))


def _row_alerts(rows: DataFrame, risky: DataFrame, usual: DataFrame, z_threshold: float) -> DataFrame:
    known = lookup_join(rows.join(F.broadcast(usual), "day", "left"), risky, ["location", "day"])
    z = F.abs(F.try_divide(clean_double("amount") - F.col("mean"), F.col("std")))
    rules = {"high_risk_location": F.col("location_rate"), "unusual_amount": F.when(z > z_threshold, z)}
    fired = F.array(*[F.struct(F.lit(rule).alias("rule"), value.alias("value")) for rule, value in rules.items()])
    alerts = known.select(F.inline(fired), "customer_id", "transaction_id", F.col("transaction_date").alias("event_time"))
    return alerts.where("value IS NOT NULL")
