"""Changes to stored customers: cascading deletes and profile upserts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import lookup_join

PROFILE_UPDATE_COLUMNS = ("employment_status", "annual_income", "risk_segment", "credit_score", "city")


def closed_customers(closures: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Distinct non-null customer ids with a closure request."""
    return closures.filter(F.col(customer).isNotNull()).select(customer).distinct()


def cascade_delete(
    tables: Mapping[str, DataFrame], closed: DataFrame, customer: str = "customer_id"
) -> dict[str, DataFrame]:
    """Every table without the rows of closed customers.

    Rows with a NULL customer and rows of other customers survive as they
    are, repeats included. Each table is anti-joined with the closed ids
    through ``lookup_join``, so a closed customer holding many rows is
    spread over many tasks.
    """
    ids = closed.select(customer)
    return {
        name: lookup_join(df, ids, customer, "left_anti").select(*df.columns)
        for name, df in tables.items()
    }


def latest_updates(updates: DataFrame, customer: str = "customer_id") -> DataFrame:
    """The winning update per customer: latest ``updated_at``, then largest id.

    ``max_by`` over ``(updated_at, update_id)`` is an ordinary aggregate, so
    arrival order does not matter and no group is sorted.
    """
    cols = [*PROFILE_UPDATE_COLUMNS, "updated_at"]
    return (
        updates.filter(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in cols]),
                F.struct(F.col("updated_at"), F.col("update_id")),
            ).alias("_w")
        )
        .select(customer, *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def upsert_profiles(
    profiles: DataFrame, updates: DataFrame, customer: str = "customer_id"
) -> DataFrame:
    """Profiles with the latest update of each customer applied.

    The winner's five columns replace those of every profile row of its
    customer (NULLs included) and set ``updated_at``; rows of customers
    without updates keep their values with NULL ``updated_at`` (or their
    existing stamp, when the profiles already carry one). Customers only
    in the updates get one new row with the other columns NULL. Applying
    the same feed twice gives the same table.
    """
    winners = latest_updates(updates, customer)
    base_cols = [c for c in profiles.columns if c != "updated_at"]
    has_stamp = "updated_at" in profiles.columns
    w = winners.select(customer, *[F.col(c).alias(f"_new_{c}") for c in winners.columns if c != customer])
    merged = profiles.join(w, customer, "left")
    matched = F.col("_new_updated_at").isNotNull()

    def pick(c: str) -> Column:
        if c in PROFILE_UPDATE_COLUMNS:
            return F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    old_stamp = F.col("updated_at") if has_stamp else F.lit(None).cast("timestamp_ntz")
    kept = merged.select(
        *[pick(c) for c in base_cols],
        F.when(matched, F.col("_new_updated_at")).otherwise(old_stamp).alias("updated_at"),
    )
    schema = dict(profiles.dtypes)
    inserted = winners.join(profiles.select(customer).distinct(), customer, "left_anti").select(
        *[
            (F.col(c) if c in winners.columns else F.lit(None)).cast(schema[c]).alias(c)
            for c in base_cols
        ],
        F.col("updated_at"),
    )
    return kept.unionByName(inserted)
