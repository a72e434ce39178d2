"""Merge duplicate client records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup, union_all
from deedbook.operators.merge import first_per_key
from deedbook.quality.duplicates import client_identity_groups
from deedbook.sources.books import Source, open_books
from deedbook.sources.scratch import materialize
from deedbook.sources.store import TableStore


def consolidate_clients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge each identity group into its lowest client id, and return counts per surviving client.

    Listings, deals and sign-ins are reassigned to the survivor, keeping only the group's earliest sign-in
    per open house. Rows that already reference a missing client are unchanged. The four updated tables
    are written to a new ``target`` folder; the source is not modified.
    """
    books = open_books(spark, source)
    store = TableStore.create(spark, target)
    groups = materialize(client_identity_groups(spark, books))
    survivors = groups.where("client_id = group_id")
    duplicates = groups.where("client_id <> group_id")

    def remap_client_ids(df: DataFrame, id_column: str) -> DataFrame:
        joined = lookup(
            df, duplicates.withColumnRenamed("client_id", id_column), id_column, "left"
        )
        return joined.withColumn(id_column, F.coalesce("group_id", id_column)).select(
            df.columns
        )

    sign_ins = books["open_house_attendees"]
    remapped_sign_ins = lookup(sign_ins, groups, "client_id").withColumn(
        "client_id", F.col("group_id")
    )
    with_sort_key = remapped_sign_ins.withColumn(
        "order", F.struct("signed_in_at", "attendee_id")
    )
    earliest_sign_ins = first_per_key(
        with_sort_key, ["open_house_id", "client_id"], "order"
    ).select(sign_ins.columns)
    store.replace_all(
        {
            "brokerage_clients": books["brokerage_clients"].join(
                duplicates, "client_id", "left_anti"
            ),
            "listings": remap_client_ids(books["listings"], "seller_client_id"),
            "deals": remap_client_ids(books["deals"], "buyer_client_id"),
            "open_house_attendees": earliest_sign_ins.unionByName(
                lookup(sign_ins, groups, "client_id", "left_anti")
            ),
        }
    )
    store.commit()

    ids_by_metric = {
        "listing_count": store["listings"].select("seller_client_id"),
        "deal_count": store["deals"].select("buyer_client_id"),
        "sign_ins": store["open_house_attendees"].select("client_id"),
        "sign_ins_before": remapped_sign_ins.select("client_id"),
    }
    metric_rows = union_all(
        df.toDF("client_id").withColumn(name, F.lit(True))
        for name, df in ids_by_metric.items()
    )
    counts = metric_rows.groupBy("client_id").agg(
        *(F.count(name).alias(name) for name in ids_by_metric)
    )
    return (
        survivors.join(counts, "client_id", "left")
        .fillna(0, list(ids_by_metric))
        .select(
            "client_id",
            (F.col("group_size") - 1).alias("clients_removed"),
            "listing_count",
            "deal_count",
            "sign_ins",
            (F.col("sign_ins_before") - F.col("sign_ins")).alias("sign_ins_dropped"),
        )
    )
