import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest

from frostline.operators import rows as row_operators
from frostline.operators.rows import (
    top_n_per_key,
    with_following,
    with_surrogate_ids,
    with_row_numbers,
    with_previous,
)
from frostline.sources import tables
from tests.building import NOW, values


@pytest.fixture(scope="module")
def listings():
    """Generate listings skewed towards one station, with many tied timestamps and some hours without rows."""
    rng = random.Random(7)
    return [
        {
            "listing_id": listing_id,
            "station_id": rng.choice("AAAAAABC"),
            "listed_at": NOW
            + timedelta(minutes=20 * rng.choice([0, 1, 2, 3, 4, 20, 21, 500])),
            "wmo_id": rng.choice([None, "x", "y"]),
        }
        for listing_id in range(300)
    ]


@pytest.mark.parametrize("ids_per_stretch", [1, 40, 1 << 20])
def test_previous_and_following_rows_match_full_sort(
    frame, listings, monkeypatch, ids_per_stretch
):
    monkeypatch.setattr(row_operators, "_IDS_PER_STRETCH", ids_per_stretch)
    expected = {}
    sorted_listings = sorted(
        listings,
        key=lambda row: (row["station_id"], row["listed_at"], row["listing_id"]),
    )
    for _, rows in groupby(sorted_listings, lambda row: row["station_id"]):
        padded_rows = [
            None,
            *(
                {"listing_id": row["listing_id"], "wmo_id": row["wmo_id"]}
                for row in rows
            ),
            None,
        ]
        expected |= {
            row["listing_id"]: (previous, following)
            for previous, row, following in zip(
                padded_rows, padded_rows[1:], padded_rows[2:]
            )
        }

    rows = frame(tables.STATION_LISTINGS, listings).repartition(5)
    for add_neighbour in (with_previous, with_following):
        rows = add_neighbour(
            rows, ["station_id"], "listed_at", "listing_id", ["listing_id", "wmo_id"]
        )
    assert (
        dict(enumerate(values(rows, "previous", "following", by="listing_id")))
        == expected
    )


@pytest.mark.parametrize("time", ["seen_at", "id"])
def test_hot_key_burst_within_one_minute_is_spread_across_partitions(
    spark, monkeypatch, time
):
    monkeypatch.setattr(row_operators, "_IDS_PER_STRETCH", 100)
    skewed_df = spark.range(20_000).selectExpr(
        "id", "'busy' AS key", "timestamp_seconds(id DIV 7050) AS seen_at"
    )
    lagged_df = with_previous(skewed_df, ["key"], time, "id", ["id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = lagged_df.selectExpr(
            "id", "previous.id AS earlier", "spark_partition_id() AS task"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.earlier for row in sorted(rows)] == [None, *range(19_999)]
    assert max(Counter(row.task for row in rows).values()) < 5_000


def test_top_n_ranks_rows_within_each_key(frame, listings):
    top_df = top_n_per_key(
        frame(tables.STATION_LISTINGS, listings),
        ["station_id"],
        "listing_id DESC",
        2,
        "place",
    )
    ids_by_station = {
        station: [row["listing_id"] for row in listings if row["station_id"] == station]
        for station in "ABC"
    }
    expected = [
        (station, rank, ids_by_station[station][-rank])
        for station in "ABC"
        for rank in (1, 2)
    ]
    assert values(top_df, "station_id", "place", "listing_id") == expected


def test_row_numbers_are_contiguous_across_id_ranges(spark):
    df = spark.range(-5, 20).selectExpr("id * 400000 AS id", "pmod(id, 2) AS key")
    assert values(
        with_row_numbers(df, ["key"], "id", "number"), "number", by="key id"
    ) == [*range(1, 13), *range(1, 14)]


def test_surrogate_ids_are_above_offset_unique_and_independent_of_partitioning(spark):
    def generate_ids(num_partitions):
        return with_surrogate_ids(
            spark.range(100_000, numPartitions=num_partitions),
            "new_id",
            ["id"],
            above=2**40,
        )

    min_id, distinct_count = (
        generate_ids(3).selectExpr("min(new_id)", "count(DISTINCT new_id)").first()
    )
    assert min_id > 2**40 and distinct_count == 100_000
    assert generate_ids(3).exceptAll(generate_ids(7)).isEmpty()
