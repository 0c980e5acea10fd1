"""Account history, built from the customer master at sign-up and the subsequent change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillroll.operators.latest import get_latest_rows
from tillroll.operators.ordered import OrderedGroups
from tillroll.plans.staging import stage_customers
from tillroll.shop import Shop

# Update IDs are not chronological, so they only break ties between changes with the same timestamp.
CHANGE_ORDER = ("updated_at", "update_id")

# A change to any of these columns creates a new version in the customer history.
TRACKED_COLUMNS = (
    "email",
    "shipping_street_address",
    "shipping_city",
    "shipping_state",
    "shipping_postal_code",
    "shipping_country",
)


def account_changes(updates_df: DataFrame) -> DataFrame:
    """Stage the customer change log, keeping its ordering columns and the `is_deleted` flag."""
    changes_df = stage_customers(updates_df, keep=(*CHANGE_ORDER, "is_deleted"))
    return changes_df.withColumn("is_deleted", col("is_deleted") != 0)


def initial_account_states(users_df: DataFrame) -> DataFrame:
    """Stage the customer master in the `account_changes` schema, with null times that sort first."""
    return stage_customers(users_df).withColumns(
        {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
            "is_deleted": lit(False),
        }
    )


def account_states(shop: Shop) -> DataFrame:
    """Return the initial state and all subsequent changes of every account."""
    return initial_account_states(shop.table("customers")).unionByName(
        account_changes(shop.table("user_updates"))
    )


def account_history(
    states_df: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build the SCD Type 2 history: one row per customer and version, with its validity period.

    An update that changes no `tracked_columns` creates no version. A deletion closes the current
    version, and a later update opens a new one even with the same values. Periods never overlap.
    """
    timeline = OrderedGroups.of(
        states_df.select("customer_id", *CHANGE_ORDER, "is_deleted", *tracked_columns),
        key="customer_id",
        order=["updated_at"],
        collapse=lambda df: get_latest_rows(
            df, ["customer_id", "updated_at"], ["update_id"]
        ),
    )
    state = struct("is_deleted", *tracked_columns)
    is_deleted = col("is_deleted")
    versions = (
        timeline.with_previous("state_before", state)
        .where(is_deleted | ~state.eqNullSafe(col("state_before")))
        .with_next("valid_to", col("updated_at"))
        .where(~is_deleted)
        .with_sum_before("versions_before", lit(1))
    )
    return versions.rows().select(
        "customer_id",
        (col("versions_before") + 1).cast("int").alias("version"),
        *tracked_columns,
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
