"""Audits of bar replies from the market data API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY, HALF_TICK
from barhouse.functions.numbers import finite_columns
from barhouse.functions.times import payload_date
from barhouse.operators.latest import latest_per_key
from barhouse.sources.market_bars import (
    DAILY,
    REPLY_ORDER,
    bars_of,
    select_dated_bars,
    filter_by_period,
    open_bar_replies,
)


def audit_replies(replies: DataFrame) -> DataFrame:
    """Validate each reply against its request, reporting its ``outcome`` and missing or unrequested bars and symbols."""
    parsed = open_bar_replies(
        replies,
        ["reply_id", "vendor", "period", "start_date", "end_date", "stock_codes"],
        (),
    )
    compared = parsed.selectExpr(
        "*",
        "coalesce(failure, IF(size(items) = 0, 'empty', 'ok')) AS outcome",
        "array_distinct(array_compact(stock_codes)) AS asked",
        "bigint(size(asked)) AS asked_symbols",
        "bigint(size(array_except(asked, items.symbol))) AS missing_symbols",
        "bigint(size(array_except(items.symbol, asked))) AS unasked_symbols",
    )
    bars = compared.selectExpr("*", "inline_outer(items)").withColumn(
        "day", payload_date("ts_raw")
    )
    reply_cols = ["reply_id", "vendor", "period", "outcome"]
    symbol_count_cols = ["asked_symbols", "missing_symbols", "unasked_symbols"]
    per_reply = bars.groupBy(*reply_cols, *symbol_count_cols).agg(
        F.expr("count(item_no) AS bar_count"),
        F.expr("count(item_no) - count(day) AS undated_bars"),
        F.expr("count_if(day < start_date OR day > end_date) AS outside_bars"),
    )
    return per_reply.select(
        *reply_cols, "bar_count", "undated_bars", "outside_bars", *symbol_count_cols
    )


def build_vendor_scorecard(audit: DataFrame) -> DataFrame:
    """Aggregate the output of ``audit_replies`` by vendor and period.

    ``symbol_coverage`` is the fraction of requested symbols that have a bar, over successful replies.
    ``stray_bars`` counts the bars that have no date or fall outside the requested date range.
    """
    is_success = "outcome IN ('ok', 'empty')"
    return audit.groupBy("vendor", "period").agg(
        F.expr("count(*) AS replies"),
        F.expr(f"count_if(NOT {is_success}) AS failed_replies"),
        F.expr("count_if(outcome = 'empty') AS empty_replies"),
        F.expr("sum(bar_count) AS bars"),
        F.expr("sum(undated_bars + outside_bars) AS stray_bars"),
        F.expr(
            f"""1 - try_divide(sum(missing_symbols) FILTER (WHERE {is_success}), sum(asked_symbols) FILTER (WHERE {is_success}))
                AS symbol_coverage"""
        ),
    )


def find_vendor_mismatches(replies: DataFrame) -> DataFrame:
    """Return the daily bars whose close differs between vendors, using each vendor's latest version.

    The lake keeps the latest reply, so the stored values of these bars depend on the sync order.
    """
    parsed = open_bar_replies(
        filter_by_period(replies, DAILY), ["reply_id", "vendor"], ["close"]
    )
    latest_per_vendor = latest_per_key(
        select_dated_bars(bars_of(parsed)), [*BAR_KEY, "vendor"], REPLY_ORDER
    )
    priced_bars = latest_per_vendor.withColumns(finite_columns("close")).filter(
        "close IS NOT NULL"
    )
    close_ranges = priced_bars.groupBy(*BAR_KEY).agg(
        F.expr("count(*) AS vendor_count"),
        F.expr("min(struct(close, vendor)) AS low"),
        F.expr("max(struct(close, vendor)) AS high"),
    )
    bound_exprs = (
        f"{bound}.{name} AS {bound}_{name}"
        for bound in ("low", "high")
        for name in ("vendor", "close")
    )
    return close_ranges.filter(f"high.close - low.close > {HALF_TICK}").selectExpr(
        *BAR_KEY, "vendor_count", *bound_exprs
    )


def extra_field_profile(replies: DataFrame) -> DataFrame:
    """Profile bar fields that are not in the lake's schema: their counts, first and last seen times, and JSON types.

    A new field here usually indicates schema drift in a vendor's payload.
    """
    bars = bars_of(
        open_bar_replies(
            replies, ["reply_id", "vendor", "period", "fetched_at"], (), extras=True
        )
    )
    extra_fields = bars.filter("extra_json IS NOT NULL").selectExpr(
        "*",
        "explode(CAST(try_parse_json(extra_json) AS MAP<STRING, VARIANT>)) AS (extra_key, value)",
    )
    typed_fields = extra_fields.selectExpr(
        "*",
        """CASE substring_index(schema_of_variant(value), '<', 1)
                WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'STRING' THEN 'string' ELSE 'number' END AS json_type""",
    )
    group_cols = ["vendor", "period", "extra_key"]
    per_reply = typed_fields.groupBy(
        *group_cols, "reply_id", "fetched_at", "json_type"
    ).count()
    return per_reply.groupBy(group_cols).agg(
        F.expr("sum(count) AS bar_count"),
        F.expr("count(DISTINCT reply_id) AS reply_count"),
        F.expr("min(fetched_at) AS first_seen"),
        F.expr("max(fetched_at) AS last_seen"),
        F.expr("array_join(sort_array(collect_set(json_type)), ',') AS json_types"),
    )
