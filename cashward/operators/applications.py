"""Join applications (payments and credits) to the items they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import APPLIED_DATE
from cashward.ledger import SIDE_KEY
from cashward.plans.skew import bucketed_join

_ITEM_DETAIL_COLUMNS = ("party_id", "doc_type", "doc_number", "doc_date", "dist_date")


def with_applied_date(applications_df: DataFrame) -> DataFrame:
    """Add ``applied_date``, the effective date of the application."""
    return applications_df.selectExpr("*", f"{APPLIED_DATE} AS applied_date")


def filter_active_applications(applications_df: DataFrame) -> DataFrame:
    """Keep applications whose ``is_reversed`` is false (not null) and add ``applied_date``."""
    return with_applied_date(applications_df.filter("NOT is_reversed"))


def with_item(
    applications_df: DataFrame,
    items_df: DataFrame,
    role: str,
    how: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join each application to its ``source`` or ``target`` item; ``how`` is inner or left.

    Adds ``<role>_found`` and the item's details as ``<role>_item_<column>``. The join key is
    inherently skewed, since all of a book's cash has a null or -1 source. See ``lookup_join`` for
    the skew handling and for ``origin``.
    """
    item_id_column = f"{role}_item_id"
    item_details_df = items_df.selectExpr(
        *SIDE_KEY,
        f"item_id AS {item_id_column}",
        f"true AS {role}_found",
        *(f"{column} AS {role}_item_{column}" for column in _ITEM_DETAIL_COLUMNS),
    )
    # Use the same hot keys for both roles so that the two joins can reuse one shuffle of the items.
    item_references_df = (applications_df if origin is None else origin).selectExpr(
        f"* EXCEPT ({item_id_column})",
        f"explode(array(source_item_id, target_item_id)) AS {item_id_column}",
    )
    join_key = [*SIDE_KEY, item_id_column]
    return bucketed_join(
        applications_df,
        item_details_df,
        join_key,
        "application_id",
        how,
        item_references_df,
    )


def unpivot_applications(applications_df: DataFrame) -> DataFrame:
    """Unpivot active applications to one row per referenced item: ``item_id``, ``as_source``."""
    return (
        filter_active_applications(applications_df)
        .selectExpr(
            *SIDE_KEY,
            "application_id",
            "applied_date",
            "target_paid",
            "stack(2, source_item_id, true, target_item_id, false) AS (item_id, as_source)",
        )
        .filter("item_id IS NOT NULL")
    )
