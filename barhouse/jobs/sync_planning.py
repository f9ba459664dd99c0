"""Plan the monthly windows, requests and watermark progress of sync runs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.functions.text import trimmed
from barhouse.functions.times import month_windows, parse_user_date
from barhouse.operators.ordering import with_rank
from barhouse.sources.market_bars import DAILY
from barhouse.sources.replies import with_failure

DEFAULT_CHUNK_SIZE = 200

# Options for every request: unadjusted, gap-filled daily bars, using only data the service already has.
_REQUEST_OPTIONS = (
    f"'{DAILY}' AS period",
    "'none' AS adjust_type",
    "true AS fill_data",
    "true AS disable_download",
)

_DATE_RANGE_COLUMNS = ("start_date", "end_date")
_STOCK_CODES_SQL = "sort_array(collect_list(symbol)) AS stock_codes"


def plan_requests(
    universe: DataFrame, start: date, end: date, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Build one request for unadjusted daily bars per calendar month and chunk of the sorted universe."""
    require_positive(chunk_size=chunk_size)
    chunks = universe.groupBy(_batch_no("position", chunk_size)).agg(
        F.expr(_STOCK_CODES_SQL)
    )
    windows = F.inline(month_windows(f"DATE '{start}'", f"DATE '{end}'")).alias(
        *_DATE_RANGE_COLUMNS
    )
    return chunks.select(windows, "*").selectExpr("*", *_REQUEST_OPTIONS)


def plan_backfill(gaps: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Build requests that cover missing date ranges (``symbol, gap_start, gap_end``) with little over-fetching.

    Each month's affected symbols are sorted and chunked. A request spans the gaps of the symbols in its chunk.
    """
    require_positive(chunk_size=chunk_size)
    monthly_gaps = gaps.select(
        "symbol", F.inline(month_windows("gap_start", "gap_end"))
    ).toDF("symbol", *_DATE_RANGE_COLUMNS)
    bounds = F.expr("min(start_date) AS start_date"), F.expr(
        "max(end_date) AS end_date"
    )
    symbol_ranges = monthly_gaps.groupBy(
        F.expr("trunc(start_date, 'MONTH') AS month"), "symbol"
    ).agg(*bounds)
    chunks = with_rank(symbol_ranges, ["month"], ["symbol"]).groupBy(
        "month", _batch_no("rank", chunk_size)
    )
    return chunks.agg(*bounds, F.expr(_STOCK_CODES_SQL)).selectExpr(
        *_DATE_RANGE_COLUMNS, "batch_no", "stock_codes", *_REQUEST_OPTIONS
    )


def _batch_no(position_column: str, chunk_size: int) -> Column:
    return F.expr(f"int(({position_column} - 1) DIV {chunk_size} + 1) AS batch_no")


def plan_windows(runs: DataFrame) -> DataFrame:
    """Validate each requested run, skip dates covered by its watermark, and split the rest into monthly windows.

    Each run produces one ``planned`` row per window, or a single row with status ``invalid`` or ``nothing_to_do``.
    """
    uses_watermark = F.col("incremental") & (
        trimmed("coalesce(watermark_text, '')") != ""
    )
    parsed_runs = runs.select(
        "run_id",
        parse_user_date("start_date").alias("asked_start"),
        parse_user_date("end_date").alias("last_day"),
        uses_watermark.alias("resumes"),
        F.when(uses_watermark, parse_user_date("watermark_text")).alias("watermark"),
        F.expr("least(chunk_size, fetch_concurrency, 1) = 1 AS sizes_ok"),
    )
    validated_runs = parsed_runs.selectExpr(
        "run_id",
        "last_day",
        """sizes_ok AND asked_start IS NOT NULL AND last_day IS NOT NULL
           AND (NOT resumes OR watermark IS NOT NULL) AS valid""",
        "IF(valid, greatest(asked_start, watermark + 1), NULL) AS start",
    )
    windows = validated_runs.select(
        "*",
        F.posexplode_outer(month_windows("start", "last_day")).alias("index", "span"),
    )
    return windows.selectExpr(
        "run_id",
        "coalesce(index + 1, 0) AS window_no",
        "CASE WHEN NOT valid THEN 'invalid' WHEN index IS NULL THEN 'nothing_to_do' ELSE 'planned' END AS status",
        "span.*",
    )


def compute_watermark_progress(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute the new watermark and the retry start date for each incremental run.

    A request succeeds if any of its attempts does. The watermark stops before the first window with a
    request that never succeeded, because advancing past it would leave a gap that no later run fills.
    """
    window_keys = ["run_id", "start_date", "end_date"]
    attempts = with_failure(
        replies.filter("run_id IS NOT NULL"), [*window_keys, "batch_no"]
    )
    requests = attempts.groupBy(*window_keys, "batch_no").agg(
        F.expr("every(failure IS NOT NULL) AS failed")
    )
    windows = requests.groupBy(*window_keys).agg(F.expr("count_if(failed) AS failures"))
    flagged_windows = windows.selectExpr(
        "*",
        "sum(failures) OVER (PARTITION BY run_id ORDER BY start_date, end_date) = 0 AS committed",
    )
    progress = flagged_windows.groupBy("run_id").agg(
        F.expr("count(*) AS windows"),
        F.expr("count_if(committed) AS committed_windows"),
        F.expr(
            "max(IF(committed, struct(start_date, end_date), NULL)).end_date AS watermark"
        ),
        F.expr("min(IF(committed, NULL, start_date)) AS retry_from"),
        F.expr("sum(failures) AS failed_requests"),
    )
    return progress.join(runs.filter("incremental").select("run_id"), "run_id")
