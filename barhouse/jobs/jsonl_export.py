"""Export bars as JSON Lines for downstream tools, one dataset per period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import MEASURES
from barhouse.functions.numbers import finite_columns
from barhouse.functions.text import is_one_of
from barhouse.lake.layouts import DAILY_JSONL, MINUTE_JSONL, Layout
from barhouse.lake.table import Lake
from barhouse.sources.market_bars import (
    DAILY,
    ONE_MINUTE,
    bars_of,
    select_dated_bars,
    filter_by_period,
    open_bar_replies,
)
from barhouse.workspace import cached

JSONL_MEASURES = (*MEASURES, "settle", "open_interest")


def export_bars_to_jsonl(replies: DataFrame, lake: Lake) -> None:
    """Append all daily and one-minute bars in ``replies`` to their datasets. Other periods are dropped.

    Minute bars keep their raw timestamp. JSON does not support NaN or infinity, so those values become null.
    """
    supported_replies = replies.filter(is_one_of("period", [DAILY, ONE_MINUTE]))
    dated_bars = select_dated_bars(
        bars_of(open_bar_replies(supported_replies, ["period"], JSONL_MEASURES))
    )
    with cached(dated_bars.withColumns(finite_columns(*JSONL_MEASURES))) as bars:
        lake.table(DAILY_JSONL).append(filter_by_period(bars, DAILY))
        minute_bars = filter_by_period(bars, ONE_MINUTE).selectExpr(
            "* EXCEPT (time)", "time AS trade_date", "ts_raw AS time"
        )
        lake.table(MINUTE_JSONL).append(minute_bars)


def read_jsonl_dataset(lake: Lake, layout: Layout) -> DataFrame:
    """Read a JSON Lines dataset, adding the ``dataset`` name and partition ``folder`` to each record."""
    records = (
        lake.table(layout)
        .read()
        .withColumns(
            {"dataset": F.lit(layout.name), "folder": layout.partition_folder()}
        )
    )
    return records.select(
        "dataset", "folder", "symbol", "exchange", "time", *JSONL_MEASURES, "source"
    )
