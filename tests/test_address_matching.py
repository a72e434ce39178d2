"""Tests for matching feed address variants to stored properties. All addresses are synthetic."""

from pyspark.sql import functions as F

from deedbook.quality.duplicates import match_property_addresses
from deedbook.sources.books import open_books
from tests.awkward import feed_line
from tests.support import records, make_source, collect_tuples

STORED_ADDRESSES = {
    1: ("12 Alder St, Apt 4B", "07302"),
    2: ("12 Alder St, Apt 4C", "07302"),
    3: ("12 Alder St", "07302"),
    4: ("12 Alder St", "07310"),
    5: ("9 W Élan Ave ½", "10012"),
    6: ("7 Unity Ter", "10012"),
    7: ("7 UNITY TERRACE", "10012"),
    8: ("Address withheld", "10012"),
}

# Maps each (address, ZIP code) to its expected (property ID, match rule, candidate count).
EXPECTED_MATCHES = {
    ("12 Alder St, Apt 4B", "07302"): (1, "exact", 1),
    ("12 ALDER STREET #4b ", "7302"): (1, "standardized", 1),
    ("12\xa0Alder St., Unit 4-B", "07302-0001"): (1, "standardized", 1),
    ("12 alder st apartment #4C", " 07302"): (2, "standardized", 1),
    ("12 Alder St\nApt 4C", "07302"): (2, "standardized", 1),
    ("9 West élan Avenue 1/2", "10012"): (5, "standardized", 1),
    ("7 Unity Terr.", "10012"): (6, "standardized", 2),
    ("7 UNITY TERRACE", "10012"): (7, "exact", 1),
    ('The "Mill" House, 12 Alder St, Apt 4B c\\o porter', "07302"): (
        1,
        "without_remarks",
        1,
    ),
    ("12 Alder St\nRear entrance", "07310"): (4, "without_remarks", 1),
    ("12 Alder St, Apt 4B", ""): (1, "by_city", 1),
    ("Address withheld", "10012"): (8, "exact", 1),
}
UNMATCHED_ADDRESSES = [
    ("12 Alder St", ""),
    ("12 Alder St, Apt 4B", "07310"),
    ("12 Alder St, Apt 5B", "07302"),
    ("12 Alder St (Apt 9)", "07302"),
    ("121 Alder St", "07302"),
    ("12 Alder Ave", "07302"),
    ("9 W Élan Ave", "10012"),
    ("ADDRESS WITHHELD", "10012"),
    ("", ""),
    ("#" * 20_000, "10012"),
]


def test_matches_each_address_by_strictest_rule(spark):
    expected = EXPECTED_MATCHES | dict.fromkeys(UNMATCHED_ADDRESSES, (None, None, 0))
    feed_rows = [
        feed_line(n, property_address=address or None, zip_code=zip_code)
        for n, (address, zip_code) in enumerate(expected)
    ]
    properties = [
        {
            "property_id": property_id,
            "address": address,
            "zip_code": zip_code,
            "city_name": "New York",
        }
        for property_id, (address, zip_code) in STORED_ADDRESSES.items()
    ]
    matches_df = match_property_addresses(
        spark, make_source(spark, deal_feed=feed_rows, brokerage_properties=properties)
    )
    rows = collect_tuples(
        matches_df,
        "property_address",
        "zip_code",
        "property_id",
        "match_rule",
        "candidates",
    )
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_reformatted_sample_addresses_match_original_properties(spark, sample):
    properties_df = open_books(spark, sample)["brokerage_properties"]
    variants_df = properties_df.select(
        F.col("property_id").alias("line_id"),
        F.upper(
            F.regexp_replace(
                F.regexp_replace("address", r" St\b", " Street"), ", Apt ", " #"
            )
        ).alias("spelling"),
        F.concat(F.col("zip_code").cast("int"), F.lit("-0001")).alias("zip_code"),
        "city_name",
    ).withColumnRenamed("spelling", "property_address")
    matches_df = match_property_addresses(
        spark, {"deal_feed": variants_df, "brokerage_properties": properties_df}
    )
    id_pairs = collect_tuples(
        matches_df.join(variants_df, ["property_address", "zip_code"]),
        "property_id",
        "line_id",
    )
    assert len(id_pairs) == properties_df.count()
    assert all(matched_id == expected_id for matched_id, expected_id in id_pairs)


def test_line_counts_sum_to_feed_row_count(spark, awkward_folder, awkward_tables):
    matches = records(match_property_addresses(spark, awkward_folder))
    assert sum(row["line_count"] for row in matches) == len(awkward_tables["deal_feed"])
