"""Convert threads with quoted replies into conversations in reply order, with the quotes removed.

Normal-sized conversations are co-located by a single shuffle and linked in memory. Oversized conversations are never
loaded into one task: their passage hashes are matched with distributed joins, and ``reply_trees`` orders their reply
trees. Both paths share the same parsing and quote resolution logic and produce the same rows.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm.quote_parsing import Message
from barhouse.llm.reply_trees import depth_first_order, walk_tree
from barhouse.llm.words import CHUNK_BYTES, iter_chunks, map_chunks
from barhouse.operators.lookup import broadcast_if_small, join_lookup
from barhouse.operators.ordering import with_rank
from barhouse.workspace import stored

# Size limit for processing a conversation in a single task. Each message counts as its text plus a fixed overhead.
MAX_IN_MEMORY_BYTES = 4 << 20
_MESSAGE_BYTES = 1024

_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")
_LINKED_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "position", "turn"), pa.int64())
    | dict.fromkeys(("role", "text"), pa.string())
    | dict.fromkeys(("reply_to", "depth", "n_quoted"), pa.int64())
    | {"untraced_quotes": pa.list_(pa.string())}
)


def _link_conversation(message_rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield ``_LINKED_SCHEMA`` rows for one conversation, given its ``_MESSAGE_COLUMNS`` rows."""
    rows = sorted(
        set(message_rows),
        key=lambda row: (
            row[1] is None,
            row[1] or 0,
            row[2] is not None,
            row[2] or "",
            row[3],
        ),
    )
    messages = [Message(text) for *_, text in rows]
    origins = {}
    resolutions = []
    last_quoting_node = max(
        (node for node, message in enumerate(messages, 1) if message.quotes), default=0
    )
    for node, message in enumerate(messages, 1):
        resolutions.append(message.trace(origins))
        for passage in message.own_passages() if node < last_quoting_node else ():
            origins.setdefault(passage, node)
    parents = [
        resolution.parent or previous_node
        for previous_node, resolution in enumerate(resolutions)
    ]
    for node, (position, depth) in (positions := walk_tree(parents)).items():
        (conv_id, turn, role, _), parent = rows[node - 1], parents[node - 1]
        reply_to = positions[parent][0] if parent else None
        yield conv_id, position, turn, role, messages[
            node - 1
        ].text, reply_to, depth, *resolutions[node - 1][1:]


def _link_in_memory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link replies in memory, one conversation at a time. The input must be sorted by conversation."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=_LINKED_SCHEMA)

    message_rows = (
        row
        for chunk in iter_chunks(batches)
        for row in zip(*(chunk[name].to_pylist() for name in _MESSAGE_COLUMNS))
    )
    linked_rows, buffered_size = [], 0
    for _, conversation in groupby(message_rows, itemgetter(0)):
        conversation = list(conversation)
        linked_rows += _link_conversation(conversation)
        buffered_size += sum(len(text) + 1 for *_, text in conversation)
        if buffered_size >= CHUNK_BYTES:
            yield to_record_batch(linked_rows)
            linked_rows, buffered_size = [], 0
    if linked_rows:
        yield to_record_batch(linked_rows)


def _find_quote_origins(ranked: DataFrame) -> DataFrame:
    """Return the ``origins`` of the matched passages for each message that quotes earlier messages."""

    def extract_passages(chunk: pa.RecordBatch) -> dict:
        messages = list(map(Message, chunk["text"].to_pylist()))
        hash_list_type = pa.list_(pa.int64())
        own = pa.array(
            [list(message.own_passages()) for message in messages], hash_list_type
        )
        quoted = pa.array(
            [list(message.quoted_passages()) for message in messages], hash_list_type
        )
        return {
            "tree": chunk["tree"],
            "node": chunk["node"],
            "own": own,
            "quoted": quoted,
        }

    schema = "tree string, node long, own array<long>, quoted array<long>"
    passages = stored(
        map_chunks(ranked.select("tree", "node", "text"), extract_passages, schema),
        "message-passages",
    )
    own, quoted = (
        passages.selectExpr("tree", "node", f"explode({name}) AS passage")
        for name in ("own", "quoted")
    )
    origins = own.groupBy("tree", "passage").agg(F.min("node").alias("origin"))
    matched = join_lookup(quoted, origins, ["tree", "passage"]).where("origin < node")
    return matched.groupBy("tree", "node").agg(
        F.collect_list(F.array("passage", "origin")).alias("origins")
    )


def _link_by_joins(messages_df: DataFrame) -> DataFrame:
    """Return ``_LINKED_SCHEMA`` rows for conversations of any size, using distributed joins."""

    def resolve_quotes(chunk: pa.RecordBatch) -> dict:
        messages = list(map(Message, chunk["text"].to_pylist()))
        resolutions = (
            msg.trace(dict(origins or ()))
            for msg, origins in zip(messages, chunk["origins"].to_pylist())
        )
        parents, quoted_counts, untraced_quotes = zip(*resolutions)
        return {
            name: chunk[name] for name in ("tree", "node", *_MESSAGE_COLUMNS[:-1])
        } | {
            "text": pa.array([msg.text for msg in messages], pa.string()),
            "parent": [
                parent or node - 1
                for parent, node in zip(parents, chunk["node"].to_pylist())
            ],
            "n_quoted": list(quoted_counts),
            "untraced_quotes": pa.array(untraced_quotes, pa.list_(pa.string())),
        }

    deduped = messages_df.distinct().withColumn("is_undated", F.col("turn").isNull())
    ranked = with_rank(
        deduped, ["tree"], ["is_undated", *_MESSAGE_COLUMNS[1:]]
    ).withColumnRenamed("rank", "node")
    schema = """tree string, node long, conv_id long, turn long, role string, text string, parent long, n_quoted long,
                untraced_quotes array<string>"""
    resolved = map_chunks(
        ranked.join(_find_quote_origins(ranked), ["tree", "node"], "left"),
        resolve_quotes,
        schema,
    )
    resolved = stored(resolved, "traced-messages")
    positions = depth_first_order(resolved)
    parents = positions.selectExpr("tree", "node AS parent", "position AS reply_to")
    linked = join_lookup(
        resolved, parents, ["tree", "parent"], "left", is_stored=True
    ).join(positions, ["tree", "node"])
    return linked.select(_LINKED_SCHEMA.names)


def link_replies(
    messages: DataFrame, gathered_bytes: int = MAX_IN_MEMORY_BYTES
) -> DataFrame:
    """Strip quotes from ``messages`` (conv_id, turn, role, text) and order each conversation by its reply tree.

    Each quoted passage resolves to the first earlier message in the conversation that contains it unquoted. A message's
    parent is the message it quotes at the shallowest level, with ties broken by most quoted text, then most recent. If
    no quote resolves, the parent is the previous message. Messages are ordered depth-first.

    Returns conv_id, ``position`` (1-based), turn, role, text, ``reply_to`` (the parent's position; null for the first
    message), ``depth``, ``n_quoted`` (the number of messages quoted, summed over quote levels) and ``untraced_quotes``
    (verbatim quoted paragraphs with content not found in any earlier message). Fenced code blocks are left unchanged.

    Duplicate rows are dropped. Ties on turn are ordered by role and text, and null turns sort last. Rows with a null
    conv_id form one conversation, a null role stays null, and null text becomes an empty string. Text is never
    truncated, other columns are ignored, and empty input returns no rows. ``gathered_bytes`` is the size limit for
    linking a conversation in memory; it affects only the execution plan, not the result.
    """
    normalised = messages.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "ifnull(string(text), '') AS text",
    ).selectExpr("*", "ifnull(string(conv_id), '') AS tree")
    sizes = normalised.groupBy("tree").agg(
        F.expr(f"sum(octet_length(text) + {_MESSAGE_BYTES}L) AS size")
    )
    oversized = stored(
        sizes.where(F.col("size") > gathered_bytes).select("tree"), "huge-conversations"
    )

    def link_per_partition(df: DataFrame) -> DataFrame:
        partitioned = (
            df.select(*_MESSAGE_COLUMNS)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id")
        )
        return partitioned.mapInArrow(
            _link_in_memory, from_arrow_schema(_LINKED_SCHEMA)
        )

    if oversized.isEmpty():
        return link_per_partition(normalised)
    oversized = broadcast_if_small(oversized)
    return link_per_partition(normalised.join(oversized, "tree", "left_anti")).union(
        _link_by_joins(normalised.join(oversized, "tree", "semi"))
    )


def format_conversations(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Aggregate ``link_replies`` output into rows of conv_id, ``part`` (0-based), ``messages`` and chat ``text``.

    Conversations longer than ``messages_per_part`` are split into multiple parts. Each message is rendered as a
    ``<|role|>`` line, its text, and an ``<|end|>`` line. A null role is rendered as ``unknown``.
    """
    parts = linked.groupBy(
        "conv_id", F.expr(f"(position - 1) div {messages_per_part}").alias("part")
    )
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct(_LINKED_SCHEMA.names[1:]))).alias(
            "messages"
        )
    )
    render_expr = r"transform(messages, it -> concat('<|', ifnull(it.role, 'unknown'), '|>\n', it.text, '\n<|end|>'))"
    return parts.selectExpr("*", rf"array_join({render_expr}, '\n') AS text")
