"""Parse the JSON bodies of service replies, which have ``status`` and ``body`` columns."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from barhouse.operators.sizing import spread_if_small
from barhouse.sources.payloads import SymbolItems, to_json_text, parse_body

Aliases = Mapping[str, Sequence[str]]
ItemReader = Callable[[int | None, str | None], list[tuple] | None]

_ITEMS_PER_BATCH = 10_000


def parse_replies(
    replies: DataFrame,
    find_items: Callable[..., SymbolItems],
    fields: Aliases,
    keep: Sequence[str],
    known_keys: frozenset[str] | None = None,
) -> DataFrame:
    """Return one row per reply with its ``keep`` columns, its ``failure`` and the ``items`` found by ``find_items``.

    ``failure`` is ``no_response``, ``http_error``, ``bad_json``, or null on success. Only successful
    replies have items. Each item has its ``symbol``, a 1-based ``item_no`` within that symbol, and each
    of ``fields`` as a string, taken from the first alias present. If ``known_keys`` is given, all
    other keys are collected into the JSON object ``extra_json``.
    """
    passthrough_cols = [
        name for name in replies.columns if name in keep or name == "status"
    ]
    field_names = ["symbol", "item_no", "extra_json", *fields]
    item_type = pa.struct(
        [
            (name, pa.int32() if name == "item_no" else pa.string())
            for name in field_names
        ]
    )
    bodies = spread_if_small(
        replies.select(*dict.fromkeys([*passthrough_cols, "body"]))
    )
    parsed_replies = bodies.mapInArrow(
        lambda batches: _parse_batches(
            batches,
            _make_item_reader(find_items, fields, known_keys),
            passthrough_cols,
            item_type,
        ),
        bodies.schema[: len(passthrough_cols)].add(
            "items", from_arrow_type(pa.list_(item_type))
        ),
    )
    return parsed_replies.selectExpr(
        *keep,
        """CASE WHEN status IS NULL THEN 'no_response'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN items IS NULL THEN 'bad_json' END AS failure""",
        "coalesce(items, array()) AS items",
    )


def with_failure(replies: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and the ``failure`` of each reply, without extracting items."""
    return parse_replies(replies, lambda body: iter(()), {}, keep).drop("items")


def explode_items(parsed_replies: DataFrame) -> DataFrame:
    """Explode parsed replies into one row per item, each with its reply's columns."""
    return parsed_replies.selectExpr("* EXCEPT (failure, items)", "inline(items)")


def _make_item_reader(
    find_items: Callable[..., SymbolItems],
    fields: Aliases,
    known_keys: frozenset[str] | None,
) -> ItemReader:
    # Vendors use few distinct key sets, so alias resolution is cached per set.
    @lru_cache(maxsize=1024)
    def resolve_aliases(keys: tuple[str, ...]) -> tuple[list, list]:
        field_keys = [
            next((key for key in aliases if key in keys), None)
            for aliases in fields.values()
        ]
        return field_keys, [key for key in keys if known_keys and key not in known_keys]

    def read_items(status: int | None, body: str | None) -> list[tuple] | None:
        if status is None or not 200 <= status <= 299:
            return None
        try:
            parsed = parse_body(body)
        except ValueError:
            return None
        items, counts = [], defaultdict(int)
        for symbol, objects in find_items(parsed):
            for item_no, raw_item in enumerate(objects, counts[symbol] + 1):
                field_keys, unknown_keys = resolve_aliases(tuple(raw_item))
                extras = (
                    {key: raw_item[key] for key in unknown_keys}
                    if unknown_keys
                    else None
                )
                items.append((symbol, item_no, extras, *map(raw_item.get, field_keys)))
            counts[symbol] += len(objects)
        return items

    return read_items


def _to_text_array(values: Sequence) -> pa.Array:
    """Build a string array, keeping strings and numbers verbatim, nulls as null, and other values as JSON."""
    try:
        encoded = pa.array(values, pa.binary())
    except (pa.ArrowTypeError, UnicodeEncodeError):
        encoded = pa.array(
            [v if v is None or type(v) is bytes else _encode_value(v) for v in values],
            pa.binary(),
        )
    return encoded.cast(pa.string())


def _encode_value(value) -> bytes:
    return (value if isinstance(value, str) else to_json_text(value)).encode(
        errors="replace"
    )


def _build_item_lists(
    replies: list[list[tuple] | None], item_type: pa.StructType
) -> pa.Array:
    items, offsets = [], [0]
    for reply in replies:
        items += reply or ()
        offsets.append(len(items))
    symbols, item_numbers, *fields = (
        zip(*items) if items else [()] * item_type.num_fields
    )
    columns = [
        _to_text_array(symbols),
        pa.array(item_numbers, pa.int32()),
        *map(_to_text_array, fields),
    ]
    null_mask = pa.array([reply is None for reply in replies], pa.bool_())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, fields=item_type), mask=null_mask
    )


def _parse_batches(
    batches: Iterable[pa.RecordBatch],
    read_items: ItemReader,
    carried: list[str],
    item_type: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        replies, num_buffered_items = [], 0
        for end, (status, body) in enumerate(
            zip(batch["status"].to_pylist(), batch["body"].to_pylist()), 1
        ):
            replies.append(read_items(status, body))
            num_buffered_items += len(replies[-1] or ())
            if num_buffered_items >= _ITEMS_PER_BATCH or end == len(batch):
                batch_slice = batch.select(carried)[end - len(replies) : end]
                yield batch_slice.append_column(
                    "items", _build_item_lists(replies, item_type)
                )
                replies, num_buffered_items = [], 0
