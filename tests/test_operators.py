"""Test that generic operators match brute-force results and split hot keys."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flagfall.operators import components, joins
from flagfall.operators.components import connected_components
from flagfall.operators.intervals import (
    count_events_within,
    merge_intervals,
    split_by_hour,
)
from flagfall.operators.keys import KeyViolation, upsert_rows, require_valid_keys
from flagfall.operators.numbering import top_n_rows, with_row_number
from flagfall.operators.sequences import (
    Measure,
    with_neighbours,
    with_running_aggregates,
)
from flagfall.operators.slicing import SLICE, Timeline, with_slices
from flagfall.schemas import INT, LONG, TEXT, TIME, make_schema
from flagfall.workspace import SLICE_ROWS_CONF, settings
from tests.compare import assert_rows_equal
from tests.support import make_dataframe

EVENTS_SCHEMA = make_schema(key=TEXT, time=TIME, id=LONG, end=TIME, value=LONG)
TIMELINE = Timeline(["key"], ["time", "id"])
START = datetime(1969, 12, 29)


@pytest.fixture(scope="module")
def events():
    """Return skewed events spanning the Unix epoch, a third of which share a key and timestamp."""
    rng = Random(3)
    rows = []
    for event_id in range(600):
        is_duplicate = event_id < 200
        time = START + timedelta(hours=30 if is_duplicate else rng.randrange(24 * 40))
        rows.append(
            {
                "key": "hot" if is_duplicate else rng.choice(["hot", "a", "", None]),
                "time": time,
                "id": event_id,
                "end": time + timedelta(hours=rng.choice([0, 1, 1, 2, 40])),
                "value": rng.choice([None, -2, 1, 5]),
            }
        )
    rng.shuffle(rows)
    return rows


def test_duplicate_timestamps_are_split_into_ordered_slices(spark, events):
    with settings(spark, {SLICE_ROWS_CONF: "10"}):
        sliced_df = with_slices(make_dataframe(spark, events, EVENTS_SCHEMA), TIMELINE)
    rows = sliced_df.where("key = 'hot'").orderBy("time", "id").collect()
    slice_ids = [row[SLICE] for row in rows]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 100
    assert len(rows) == sum(event["key"] == "hot" for event in events)


def test_millions_of_duplicates_are_split_regardless_of_compression(spark, tmp_path):
    duplicates_df = spark.range(4_000_000).selectExpr(
        "'hot' key", "TIMESTAMP_NTZ '2024-01-05' time"
    )
    duplicates_df.write.parquet(path := str(tmp_path / "copies"))
    df = spark.read.parquet(path).withColumn("id", F.monotonically_increasing_id())
    sizes = [
        size for _, size in with_slices(df, TIMELINE).groupBy(SLICE).count().collect()
    ]
    assert sum(sizes) == 4_000_000 and len(sizes) > 4 and max(sizes) < 2_000_000


@pytest.mark.parametrize("files", [1, 400])
def test_skewed_day_is_split_regardless_of_file_count(spark, files):
    df = spark.range(4000).selectExpr(
        "'hot' key",
        "TIMESTAMP_NTZ '2024-01-05' time",
        "id",
        f"string(id % {files}) file_name",
    )
    file_rows = {str(file_index): 4000 // files for file_index in range(files)}
    with settings(spark, {SLICE_ROWS_CONF: "200"}):
        sliced_df = with_slices(
            df, Timeline(["key"], ["time", "id"], file_rows=file_rows)
        )
    sizes = [size for _, size in sliced_df.groupBy(SLICE).count().collect()]
    assert sum(sizes) == 4000 and 20 < len(sizes) < 80 and max(sizes) < 1000


def test_top_n_across_partitions_matches_order_by_limit(spark, events):
    df = make_dataframe(spark, events, EVENTS_SCHEMA).repartition(9)
    order_by = [F.desc("time"), "id"]
    assert (
        top_n_rows(df, order_by, 40).collect()
        == df.orderBy(*order_by).limit(40).collect()
    )


def test_neighbours_match_lag_and_lead(strained, events):
    df = make_dataframe(strained, events, EVENTS_SCHEMA)
    window = Window.partitionBy("key").orderBy("time", "id")
    assert_rows_equal(
        with_neighbours(df, TIMELINE, "id").select("id", "previous.id", "next.id"),
        df.select("id", F.lag("id").over(window), F.lead("id").over(window)),
    )


@pytest.mark.parametrize(
    ("options", "frame_bounds"),
    [
        ({"include_current": False}, (Window.unboundedPreceding, -1)),
        ({"backwards": True}, (0, Window.unboundedFollowing)),
    ],
)
def test_running_sums_match_unsliced_window(strained, events, options, frame_bounds):
    df = make_dataframe(strained, events, EVENTS_SCHEMA)
    window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(*frame_bounds)
    totals_df = with_running_aggregates(
        df, TIMELINE, {"total": Measure(F.sum, "value")}, **options
    )
    assert_rows_equal(
        totals_df.select("id", "total"), df.select("id", F.sum("value").over(window))
    )


def test_merged_intervals_match_sequential_merge(strained, events):
    expected = []
    for event in sorted(events, key=lambda e: (str(e["key"]), e["time"])):
        last = expected[-1] if expected else None
        if (
            last
            and last[0] == event["key"]
            and event["time"] - last[2] < timedelta(hours=4)
        ):
            last[2:] = max(last[2], event["end"]), last[3] + event["id"]
        else:
            expected.append([event["key"], event["time"], event["end"], event["id"]])
    merged_df = merge_intervals(
        make_dataframe(strained, events, EVENTS_SCHEMA), TIMELINE, "end", 4, ["id"]
    )
    assert_rows_equal(merged_df, expected)


def test_event_counts_within_intervals_match_brute_force(strained, events):
    expected = []
    for interval in events:
        key_times = (
            event["time"] for event in events if event["key"] == interval["key"]
        )
        matching_times = [
            time for time in key_times if interval["time"] <= time <= interval["end"]
        ]
        expected.append((interval["id"], len(matching_times), min(matching_times)))
    df = make_dataframe(strained, events, EVENTS_SCHEMA)
    counts_df = count_events_within(df, df, ["key"], "time", "end", "time")
    assert_rows_equal(counts_df.select("id", "events", "first_event"), expected)


def test_split_by_hour_preserves_duration_of_long_interval(spark):
    start = datetime(2024, 1, 1, 10, 30)
    end = datetime(2026, 1, 1, 3)
    hourly_df = split_by_hour(
        make_dataframe(spark, [{"time": start, "end": end}], EVENTS_SCHEMA),
        "time",
        "end",
    )
    total_seconds, last_hour = hourly_df.agg(
        F.sum("seconds"), F.max("hour_start")
    ).first()
    assert (total_seconds, last_hour) == (
        (end - start).total_seconds(),
        datetime(2026, 1, 1, 2),
    )


def test_row_numbers_are_consecutive_across_range_partitions(strained, events):
    df = make_dataframe(strained, events, EVENTS_SCHEMA)
    window = Window.partitionBy("key")
    order_by = [F.desc("time"), "id"]
    assert_rows_equal(
        with_row_number(df, ["key"], order_by, "place", size="size").select(
            "id", "place", "size"
        ),
        df.select(
            "id",
            F.row_number().over(window.orderBy(*order_by)),
            F.count("*").over(window),
        ),
    )


def test_salted_lookup_join_keeps_unmatched_rows_and_duplicate_matches(
    strained, events
):
    df = make_dataframe(strained, events, EVENTS_SCHEMA).repartition(3)
    labels = [
        {"key": "hot", "label": 1},
        {"key": "hot", "label": 2},
        {"key": None, "label": 3},
    ]
    lookup_df = make_dataframe(strained, labels, make_schema(key=TEXT, label=INT))
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["key"], "left"),
        df.join(lookup_df, "key", "left"),
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = make_dataframe(
        spark, [{"n": 1}, {"n": 100_000}, {"n": 700_001}], make_schema(n=LONG)
    )
    repeated_df = joins.repeat_rows(counts_df, "n").withColumn(
        "task", F.spark_partition_id()
    )
    totals_df = repeated_df.groupBy("n").agg(F.count("*"), F.count_distinct("task") > 1)
    assert_rows_equal(
        totals_df, [(1, 1, False), (100_000, 100_000, False), (700_001, 700_001, True)]
    )


def test_connected_components_of_chain_star_and_pair(spark, monkeypatch):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(60)]
    star = [("hub", f"s{n}") for n in range(40)]
    edges = [*chain, *star, *star, ("", "\0"), ("alone", "alone")]
    Random(0).shuffle(edges)
    edges_df = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], make_schema(a=TEXT, b=TEXT)
    )
    monkeypatch.setattr(components, "_EDGES_PER_TASK", 7)
    components_df = connected_components(edges_df)
    actual = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    subgraphs = [chain, star, [("", "\0")], [("alone",)]]
    expected = [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(expected)
    assert all(component == min(nodes) for component, nodes in actual)


@pytest.mark.parametrize(
    ("keys", "problem"),
    [([1, None], "null key"), ([1, 2, 2], "repeated key"), ([1, 9], "already present")],
)
def test_key_validation_reports_violation_type(spark, keys, problem):
    def make_keys_df(values):
        return make_dataframe(
            spark, [{"k": value} for value in values], make_schema(k=INT)
        )

    with pytest.raises(KeyViolation, match=problem):
        require_valid_keys(make_keys_df(keys), ["k"], existing=make_keys_df([9]))


def test_upsert_writes_nulls_and_skips_preserved_columns(spark):
    schema = make_schema(k=INT, value=INT, kept=INT)
    target_df = make_dataframe(
        spark, [{"k": k, "value": 1, "kept": 1} for k in (1, 2)], schema
    )
    source_df = make_dataframe(
        spark, [{"k": 2, "kept": 7}, {"k": 3, "value": 3, "kept": 7}], schema
    )
    merged_df = upsert_rows(target_df, source_df, ["k"], preserve=["kept"])
    assert_rows_equal(merged_df, [(1, 1, 1), (2, None, 1), (3, 3, None)])
