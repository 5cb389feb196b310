"""Velocity and first-use alerts from state that Spark keeps for each customer.

What a customer did before is in the state store, so a batch costs what its own
rows cost, however many came before it. A batch that is replayed starts from the
state before it and raises the same alerts. Rows are combined per customer, hour
and merchant category before they are shuffled, so a customer who holds a large
part of them doesn't send them all to one task.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerlens.streaming.runner import keep_state_on_disk

# Shipped with the query, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOUR = 3_600_000_000
_USES = "customer_id string, hour long, merchant_category string, n long, first_time long, first_id string"
_ALERTS = "rule string, customer_id string, transaction_id string, time long, value double"
_STATE = "start long, categories array<string>, hours array<long>, counts array<long>"


def customer_alerts(stream: DataFrame, max_per_hour: int = 10) -> DataFrame:
    """Alerts of two rules over a transaction stream, as a stream.

    * ``velocity_breach``: once per customer and clock hour, when it passes
      ``max_per_hour`` transactions (value: their number; no transaction id);
    * ``new_category``: the first transaction in a merchant category of a
      customer who has an earlier one, in any category or none.

    Rows without customer or time are left out. Columns: rule, customer_id,
    transaction_id, event_time and value.
    """
    keep_state_on_disk(stream.sparkSession)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    uses = stream.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL").select(
        "customer_id", F.timestamp_diff("MICROSECOND", epoch, "transaction_date").alias("time"), "transaction_id", "merchant_category"
    )
    alerts = (
        uses.mapInPandas(_combined, _USES)
        .groupBy("customer_id")
        .transformWithStateInPandas(CustomerWatch(max_per_hour), outputStructType=_ALERTS, outputMode="Append", timeMode="None")
    )
    return alerts.select("rule", "customer_id", "transaction_id", F.timestamp_add("MICROSECOND", "time", epoch).alias("event_time"), "value")


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    use = ["customer_id", "hour", "merchant_category"]
    for rows in batches:
        rows = rows.sort_values(["time", "transaction_id"]).assign(hour=rows["time"] // _HOUR * _HOUR)
        rows["n"] = rows.groupby(use, dropna=False, sort=False)["transaction_id"].transform("count")
        yield rows.drop_duplicates(use).rename(columns={"time": "first_time", "transaction_id": "first_id"})[[*use, "n", "first_time", "first_id"]]


class CustomerWatch(StatefulProcessor):
    """Keeps each customer's first transaction, merchant categories and hourly counts."""

    def __init__(self, max_per_hour: int) -> None:
        self.max_per_hour = max_per_hour

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        start, categories, hours, counts = self.seen.get() or (None, [], [], [])
        before = dict(zip(hours, counts))
        added: Counter[int] = Counter()
        firsts: dict[str, tuple] = {}
        for uses in rows:
            for hour, category, n, time, first_id in uses[["hour", "merchant_category", "n", "first_time", "first_id"]].itertuples(index=False):
                added[int(hour)] += int(n)
                start = int(time) if start is None else min(start, int(time))
                if isinstance(category, str):
                    first = (int(time), first_id)
                    firsts[category] = min(firsts.get(category, first), first)
        customer = key[0]
        alerts = [
            ("velocity_breach", customer, None, hour, float(before.get(hour, 0) + n))
            for hour, n in added.items()
            if before.get(hour, 0) <= self.max_per_hour < before.get(hour, 0) + n
        ]
        new = {category: first for category, first in firsts.items() if category not in categories}
        alerts += [("new_category", customer, first_id, time, None) for time, first_id in new.values() if time > start]
        total = Counter(before) + added
        self.seen.update((start, [*categories, *new], [*total], [*total.values()]))
        if alerts:
            yield pd.DataFrame(alerts, columns=["rule", "customer_id", "transaction_id", "time", "value"]).astype({"time": "int64", "value": "float64"})

    def close(self) -> None:
        pass
