"""Routine purge jobs for the books.

Each job writes the remaining rows of the affected tables to a new ``target`` folder, by default in
the cluster's shared folder, and returns a deletion report. The source is not modified. To
delete from a warehouse in place, use ``deedbook.plans.maintenance.delete_rows``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.money import null_to_zero
from deedbook.operators.deletes import REQUEST_ID_COLUMN, Deletion, plan_deletion
from deedbook.operators.joins import union_all
from deedbook.schema.books import BOOKS
from deedbook.sources.books import Source, open_books
from deedbook.sources.store import TableStore


def _purge(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table: str,
    condition: Column,
) -> Deletion:
    store = TableStore.create(spark, target)
    deletion = plan_deletion(BOOKS, open_books(spark, source), table, condition)
    store.replace_all(deletion.remaining)
    store.commit()
    return deletion


def _with_deleted_child_aggregates(
    requests: DataFrame, children: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Rename the request id column to ``key``, and add aggregates of each request's deleted child rows (0 if none)."""
    per_parent = children.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    deleted_aggregates = {
        name: null_to_zero(F.when(F.col("deleted"), F.col(name))) for name in aggregates
    }
    return (
        requests.withColumnRenamed(REQUEST_ID_COLUMN, key)
        .join(per_parent, key, "left")
        .withColumns(deleted_aggregates)
    )


def _build_affected_rows(
    request_id_alias: str, **rows_by_action: dict[str, DataFrame]
) -> DataFrame:
    return union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.col(BOOKS[table].primary_key).alias("row_id"),
            F.col(REQUEST_ID_COLUMN).alias(request_id_alias),
            F.lit(action).alias("action"),
        )
        for action, tables in rows_by_action.items()
        for table, df in tables.items()
    )


def delete_properties_restrict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete properties with zero ``sqft`` and their school links, unless a listing references them.

    Returns one row per delete request.
    """
    books = open_books(spark, source)
    requests = _purge(
        spark, books, target, "brokerage_properties", F.col("sqft") == 0
    ).requests
    return _with_deleted_child_aggregates(
        requests, books["school_proximity"], "property_id", links_removed=F.count("*")
    )


def delete_listings_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete withdrawn and expired listings with their open houses and sign-ins, unless a deal references them.

    Returns one row per blocked listing and per deleted row.
    """
    deletion = _purge(
        spark, source, target, "listings", F.col("status").isin(*policy.LAPSED_STATUSES)
    )
    blocked = deletion.requests.where(~F.col("deleted")).withColumn(
        "listing_id", F.col(REQUEST_ID_COLUMN)
    )
    return _build_affected_rows(
        "listing_id", refused={"listings": blocked}, deleted=deletion.removed
    )


def delete_deals_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete cancelled deals, and report the revenue and expenses deleted with each."""
    books = open_books(spark, source)
    report = _purge(
        spark, books, target, "deals", F.col("status") == policy.CANCELLED
    ).requests
    key = "transaction_id"
    row_count = F.count("*")
    total_amount = F.sum("amount")
    report = _with_deleted_child_aggregates(
        report,
        books["revenues"],
        key,
        revenue_rows=row_count,
        revenue_removed=total_amount,
    )
    report = _with_deleted_child_aggregates(
        report,
        books["expenses"],
        key,
        expense_rows=row_count,
        expenses_removed=total_amount,
    )
    return report.select(
        key, "revenue_rows", "expense_rows", "revenue_removed", "expenses_removed"
    )


def delete_agents_set_null(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete agents with no listings or deals, cascade to their open houses, and unassign their clients.

    Deletion is requested for every agent; references from listings and deals block it for the active
    ones. Returns one row per row deleted or whose foreign key was set to null.
    """
    deletion = _purge(spark, source, target, "agents", F.lit(True))
    return _build_affected_rows(
        "agent_id", deleted=deletion.removed, cleared=deletion.cleared
    )


def delete_clients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete unassigned clients and their sign-ins, unless they are referenced as a seller or buyer.

    Returns one row per delete request.
    """
    books = open_books(spark, source)
    requests = _purge(
        spark, books, target, "brokerage_clients", F.isnull("assigned_agent_id")
    ).requests
    return _with_deleted_child_aggregates(
        requests,
        books["open_house_attendees"],
        "client_id",
        sign_ins_removed=F.count("*"),
    )
