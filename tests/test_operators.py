"""Compare the generic operators with brute-force results on skewed data, where a third of the rows share one key."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barhouse import workspace
from barhouse.analytics import intraday, resampling
from barhouse.operators.asof import asof_join_by_day, asof_join_within
from barhouse.operators.components import connected_components
from barhouse.operators.feeds import (
    current_bars,
    get_current_series,
    deduplicate_skewed_symbols,
)
from barhouse.operators.latest import latest_per_key
from barhouse.operators.lookup import join_lookup
from barhouse.operators.ordering import with_position, with_previous, with_rank
from barhouse.operators.sizing import filter_by_keys
from barhouse.operators.trading_days import TradingCalendar
from tests.support.build import make_bar, make_df
from tests.support.compare import get_physical_plan, collect_tuples


@pytest.fixture
def skewed(spark, many_tasks):
    rng = random.Random(7)
    rows = [
        ("hot" if n % 3 == 0 else f"k{rng.randrange(40)}", n)
        for n in rng.sample(range(9_000), 900)
    ]
    return sorted(rows), make_df(spark, "key string, n bigint", rows)


def test_rank_spans_partitions(skewed):
    rows, df = skewed
    groups = {key: [n for row_key, n in rows if row_key == key] for key, _ in rows}
    expected = [(key, n, groups[key].index(n) + 1, len(groups[key])) for key, n in rows]
    assert (
        collect_tuples(with_rank(df, ["key"], ["n"]), "key", "n", "rank", "group_size")
        == expected
    )


def test_position_is_global_row_number(skewed):
    rows, df = skewed
    assert collect_tuples(with_position(df, ["key", "n"]), "position", "key", "n") == [
        (i, *row) for i, row in enumerate(rows, 1)
    ]


def test_previous_row_crosses_partition_boundaries(skewed):
    rows, df = skewed
    expected = [
        (key, n, prev_n if prev_key == key else None)
        for (prev_key, prev_n), (key, n) in zip([(None, None), *rows], rows)
    ]
    assert (
        collect_tuples(
            with_previous(df, ["key"], ["n"], ["n"]), "key", "n", "previous.n"
        )
        == expected
    )


def test_ordering_operators_accept_empty_input(spark):
    empty_df = make_df(spark, "key string, n bigint", [])
    assert with_position(empty_df, ["n"]).isEmpty()
    assert with_rank(empty_df, ["key"], ["n"]).isEmpty()
    assert with_previous(empty_df, ["key"], ["n"], ["n"]).isEmpty()


@pytest.mark.parametrize("value_type, first", [("double", 1.0), ("string", "x")])
@pytest.mark.parametrize("counted", [False, True])
def test_latest_per_key_returns_entire_latest_row_in_every_plan(
    spark, value_type, first, counted
):
    rows = [
        ("a", 1, first),
        ("a", 2, None),
        ("a", 2, None),
        ("a", None, first),
        ("b", None, first),
    ]
    df = make_df(spark, f"key string, seq bigint, value {value_type}", rows)
    latest_df = latest_per_key(df, ["key"], ["seq"], *[F.count("*")] * counted)
    assert collect_tuples(latest_df, "key", "seq", "value") == [
        ("a", 2, None),
        ("b", None, first),
    ]


def test_versions_are_reduced_before_the_shuffle(spark):
    feed_df = make_df(
        spark,
        "daily_feed",
        [make_bar(seq, "600000.SH", date(2024, 1, 2)) for seq in range(3)],
    )
    numeric_plan = get_physical_plan(
        current_bars(feed_df.drop("source")).select("close")
    )
    assert (
        "partial_max_by(close" in numeric_plan
        and "max_by(open" not in numeric_plan
        and "Sort" not in numeric_plan
    )
    assert (
        "Partial" in get_physical_plan(current_bars(feed_df)).partition("Exchange")[2]
    )


@pytest.mark.parametrize("listed", [True, False])
def test_skewed_symbol_is_deduplicated_before_series_shuffle(
    spark, monkeypatch, listed
):
    if not listed:
        monkeypatch.setattr("barhouse.operators.feeds.listed_keys", lambda *_: None)
    times = [datetime(2024, 1, 2, 9, 31), datetime(2024, 1, 2, 9, 32)]
    rows = [make_bar(seq, "hot.SH", times[seq % 2]) for seq in range(3_000)] + [
        make_bar(-1, "cold.SH", times[0])
    ] * 2
    feed_df = make_df(
        spark,
        "minute_feed",
        [
            *rows,
            make_bar(-2, "cold.SH", times[0]),
            make_bar(-3, "no exchange", times[0]),
        ],
    )
    assert deduplicate_skewed_symbols(feed_df).count() == (5 if listed else 3)
    assert (
        collect_tuples(get_current_series(feed_df), "seq")
        == collect_tuples(current_bars(feed_df), "seq")
        == [(-1,), (2_998,), (2_999,)]
    )


@pytest.mark.parametrize(
    "query", [intraday.with_vwap, intraday.fill_gaps, resampling.rollup_to_days]
)
def test_deduplication_and_series_query_share_one_shuffle(spark, query):
    feed_df = make_df(
        spark,
        "minute_feed",
        [make_bar(seq, "1.SH", datetime(2024, 1, 2, 9, 31)) for seq in range(3)],
    )
    assert (
        get_physical_plan(query(get_current_series(feed_df))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_asof_join_by_day_matches_latest_fact_with_unbounded_lookback(spark):
    facts = [
        ("a", date(2020, 1, 1), 1),
        ("a", date(2024, 1, 3), None),
        ("b", date(2024, 1, 9), 3),
    ]
    rows = [
        ("a", date(2024, 1, 2)),
        ("a", date(2024, 1, 2)),
        ("a", date(2024, 1, 3)),
        ("b", date(2024, 1, 2)),
    ]
    joined_df = asof_join_by_day(
        make_df(spark, "symbol string, day date", rows),
        "day",
        make_df(spark, "symbol string, known_at date, n int", facts),
    )
    assert collect_tuples(joined_df, "symbol", "day(day)", "n") == [
        ("a", 2, 1),
        ("a", 2, 1),
        ("a", 3, None),
        ("b", 2, None),
    ]


def test_asof_join_within_matches_across_bucket_boundaries(spark):
    rng = random.Random(3)
    start = datetime(2024, 1, 2, 23, 30)
    fact_offsets = rng.sample(range(3_600), 60)
    row_offsets = range(3_600)
    joined_df = asof_join_within(
        make_df(
            spark,
            "symbol string, time timestamp_ntz, s int",
            [("a", start + timedelta(0, s), s) for s in row_offsets],
        ),
        "time",
        make_df(
            spark,
            "symbol string, known_at timestamp_ntz, f int",
            [("a", start + timedelta(0, f), f) for f in fact_offsets],
        ),
        seconds=60,
    )
    assert collect_tuples(joined_df, "s", "f") == [
        (s, max((f for f in fact_offsets if 0 <= s - f <= 60), default=None))
        for s in row_offsets
    ]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots_df = connected_components(make_df(spark, "one int, other int", edges))
    assert collect_tuples(roots_df) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]


@pytest.mark.parametrize("key", [["key"], ["key", "n"]])
def test_filter_by_keys_uses_predicate_for_few_keys_and_semi_join_for_many(skewed, key):
    rows, df = skewed
    keys_df = df.filter("key = 'k1' OR key = 'k2'")
    filtered_df, joined_df = (
        filter_by_keys(df, keys_df, key, max_keys) for max_keys in (1_000, 1)
    )
    assert "Join" not in get_physical_plan(
        filtered_df
    ) and "LeftSemi" in get_physical_plan(joined_df)
    assert (
        collect_tuples(filtered_df)
        == collect_tuples(joined_df)
        == [row for row in rows if row[0] in ("k1", "k2")]
    )
    assert filter_by_keys(df, keys_df.limit(0), key).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_if_small_and_salted_if_large(spark, skewed, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = skewed[1]
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("k1", 2), ("k1", 3), ("unused", 4)],
    )
    broadcast_df = join_lookup(df, lookup_df, ["key"], how)
    salted_df = join_lookup(
        df, lookup_df, ["key"], how, max_broadcast_bytes=10, rows_per_salt=40
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_df)
    assert (
        collect_tuples(broadcast_df)
        == collect_tuples(salted_df)
        == collect_tuples(df.join(lookup_df, "key", how))
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_tuples(
                    salted_df, "key", "spark_partition_id()"
                )
                if key == "hot"
            }
        )
        > 2
    )


def test_trading_calendar(spark):
    calendar = TradingCalendar(
        [date(2024, 1, 8), date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 5)]
    )
    columns = (
        calendar.days_between("DATE '2024-01-05'", "NULL"),
        calendar.count_before("DATE '2024-01-08'"),
        calendar.day_at("1"),
    )
    assert tuple(spark.range(1).select(*columns).first()) == (
        [date(2024, 1, 5), date(2024, 1, 8)],
        2,
        date(2024, 1, 4),
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.new_temp_location(spark, "lake").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.setting.left.out")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
