"""Bring a loaded warehouse up to date with what arrived since.

In this order:

1. Merge the profile change feed: the latest valid update of each customer
   replaces the values of the stored profile, and unknown customers get a new one.
2. Store quarantined rows that were rejected only because their customer had no
   profile, if it has one now.
3. Delete all rows of closed customers from every table.

Each table that changes is first written whole beside the old one, so a stop
loses nothing. Every step works from what is stored, and a step that is run
again changes nothing more: a refresh that was stopped is simply started anew.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.changes import PROFILE_UPDATE_COLUMNS, cascade_delete, latest_updates, upsert_profiles
from ledgerlens.operators.conform import conform, timestamp_literal
from ledgerlens.operators.integrity import violation_reasons
from ledgerlens.operators.joins import broadcast_if_small, lookup_join
from ledgerlens.plans.load import REASON_UNKNOWN_CUSTOMER, quarantine_json, stored_counts
from ledgerlens.sources.tables import PROFILE_UPDATES, raw_schema
from ledgerlens.sources.warehouse import QUARANTINE, Warehouse
from ledgerlens.sources.warehouse_schema import PROFILES_TABLE, WAREHOUSE, Table, stored_type

#: The declared types that a profile update has to keep.
UPDATE_TABLE = replace(
    PROFILES_TABLE,
    raw=PROFILE_UPDATES,
    fields=tuple(f for f in PROFILES_TABLE.fields if f.name in PROFILE_UPDATE_COLUMNS),
)


def merge_updates(warehouse: Warehouse, updates: DataFrame, load_ts: datetime) -> int:
    """Apply a change feed to the stored profiles; returns how many of them it names.

    Updates that break a declared type go to the quarantine, once however
    often the feed is merged, and don't count.
    """
    checked = updates.withColumn("_reasons", violation_reasons(updates, UPDATE_TABLE))
    rejected = checked.where(F.size("_reasons") > 0).select(
        F.lit(PROFILE_UPDATES).alias("table_name"),
        F.col("update_id").cast("string").alias("key_value"),
        F.col("_reasons").alias("reasons"),
        F.lit(1).cast("long").alias("copies"),
        quarantine_json(updates.columns).alias("row_json"),
        timestamp_literal(load_ts).alias("rejected_at"),
    )
    known = warehouse.table(QUARANTINE).where(F.col("table_name") == PROFILE_UPDATES)
    warehouse.append_quarantine(rejected.join(known.select("key_value"), "key_value", "left_anti"))

    typed = {f.name: F.col(f.name).cast(stored_type(f)) for f in UPDATE_TABLE.fields}
    valid = checked.where(F.size("_reasons") == 0).drop("_reasons").withColumns(typed)
    stored = warehouse.table(PROFILES_TABLE.name)
    updated = stored.join(latest_updates(valid), "customer_id", "left_semi").count()
    merged = upsert_profiles(stored, valid)
    created = F.coalesce("created_at", timestamp_literal(load_ts))
    warehouse.replace(PROFILES_TABLE.name, merged.withColumn("created_at", created))
    return updated


def retry_quarantined(warehouse: Warehouse, load_ts: datetime) -> None:
    """Store quarantined rows whose only fault was an unknown customer who is known now.

    Rows that share their key with a stored row or another such row stay in
    quarantine. A row leaves it once its key is stored for its customer.
    Waiting rows are few as a rule: they are written first, so that stored
    rows can be compared with them where they lie.
    """
    staging = f"staging_{uuid.uuid4().hex[:12]}"
    try:
        _retry(warehouse, load_ts, staging)
    finally:
        warehouse.drop_staging(staging)


def _retry(warehouse: Warehouse, load_ts: datetime, staging: str) -> None:
    customers = warehouse.table(PROFILES_TABLE.name).select("customer_id")
    quarantine = warehouse.table(QUARANTINE)
    only_unknown = F.col("reasons") == F.array(F.lit(REASON_UNKNOWN_CUSTOMER))
    now_stored = []
    for table in WAREHOUSE:
        if not table.has_customer_ref:
            continue
        waiting = quarantine.where((F.col("table_name") == table.raw) & only_unknown)
        rows = waiting.select(F.from_json("row_json", raw_schema(table.raw)).alias("_row")).select("_row.*").distinct()
        known = lookup_join(rows, customers, "customer_id", "left_semi").select(rows.columns)
        known = warehouse.stage(f"{staging}_{table.raw}", known)
        single = known.groupBy(table.key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows = 1").select(table.key)
        single = broadcast_if_small(single)
        taken = warehouse.table(table.name).select(table.key).join(single, table.key, "left_semi")
        new = known.join(single.join(taken, table.key, "left_anti"), table.key, "left_semi")
        warehouse.append(table, conform(new, table, load_ts), known.count())
        now_stored.append(_keys_of_customers(warehouse, table, waiting, f"{staging}_{table.raw}_waiting"))
    done = now_stored[0]
    for part in now_stored[1:]:
        done = done.unionByName(part)
    marked = quarantine.join(done.withColumn("_done", F.lit(True)), ["table_name", "key_value"], "left")
    left = marked.where(~(only_unknown & F.coalesce("_done", F.lit(False)))).select(quarantine.columns)
    warehouse.replace(QUARANTINE, left)


def _keys_of_customers(warehouse: Warehouse, table: Table, waiting: DataFrame, staging: str) -> DataFrame:
    """Keys of waiting rows that are stored for the customer whom the row names."""
    place = list(dict.fromkeys([table.key, "customer_id"]))
    fields = [F.get_json_object("row_json", f"$.{c}").alias(c) for c in place]
    stored = warehouse.table(table.name).select(*place)
    named = broadcast_if_small(warehouse.stage(staging, waiting.select(*fields).distinct()))
    found = stored.join(named, place, "left_semi")
    return found.select(F.lit(table.raw).alias("table_name"), F.col(table.key).alias("key_value")).distinct()


def delete_customers(warehouse: Warehouse, closed: DataFrame) -> None:
    """Delete the rows of the customers in ``closed`` from all tables, facts before profiles."""
    tables = {t.name: warehouse.table(t.name) for t in WAREHOUSE}
    left = cascade_delete(tables, closed)
    for table in reversed(WAREHOUSE):
        warehouse.replace(table.name, left[table.name])


def refresh_warehouse(
    warehouse: Warehouse, updates: DataFrame, closed: DataFrame, load_ts: datetime | None = None
) -> DataFrame:
    """Merge updates, retry quarantined rows and delete closed customers; one row per table.

    Columns: table_name, loaded_rows (before the refresh), inserted_rows,
    updated_rows (stored profiles that an update names), deleted_rows and
    stored_rows.
    """
    load_ts = load_ts or datetime.now().replace(microsecond=0)
    warehouse.finish_replacements()

    def counts() -> dict[str, int]:
        return {r.table_name: r.row_count for r in stored_counts(warehouse).collect()}

    before = counts()
    updated = {PROFILES_TABLE.name: merge_updates(warehouse, updates, load_ts)}
    retry_quarantined(warehouse, load_ts)
    grown = counts()
    delete_customers(warehouse, closed)
    after = counts()
    return warehouse.spark.createDataFrame(
        [
            (t.name, before[t.name], grown[t.name] - before[t.name], updated.get(t.name, 0),
             grown[t.name] - after[t.name], after[t.name])
            for t in WAREHOUSE
        ],
        "table_name string, loaded_rows bigint, inserted_rows bigint, updated_rows bigint, "
        "deleted_rows bigint, stored_rows bigint",
    )
