"""Candidate generation for similar lines, using a prefix index with length, positional and suffix filters.

This follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection". Each line is indexed by its rarest
words, and two lines can only match if they share an indexed token. The suffix filter compares 128-bit parity sketches
of the words after a posting. None of the filters produces false negatives.

Single words stop being selective in two cases: a common word's posting list grows with the corpus, and long lines share
even rare words by chance. In those cases, lines are indexed by pairs of words that are adjacent in rarity order. A word
found only in this line breaks two of its pairs, and a word found only in the other line breaks one, so matching lines
share a pair within twice the usual prefix length.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    counts_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
    mix_hash64,
    sort_unique_segments,
)
from barhouse.llm.exchange import Batches, HashFilter, PackedRecords, Records, select
from barhouse.llm.similarity import JaccardThreshold
from barhouse.llm.words import ALPHANUMERIC, Words, iter_chunks, map_chunks

_CELL_BITS, _TAG_BITS = 22, 26
WORD_CELLS = 1 << _CELL_BITS
COMMON_WORD_COUNT = 2000
LONG_LINE_WORDS = 200

_LIST_CELLS = 1 << 20
_DRAWS_PER_LIST = 64
_PAIRS_PER_STEP = 1 << 18
# The search for a posting's most likely match stops after this many weak candidates and keeps the best one.
_DOUBTFUL_CANDIDATES = 1000

_POSTING = {
    "list": np.uint32,
    "doc_id": np.int64,
    "line": np.int32,
    "size": np.int32,
    "lead": np.int32,
    "largest": np.int32,
    "sketch_low": np.uint64,
    "sketch_high": np.uint64,
    "is_probe": np.bool_,
}
_MEETINGS = "doc_id long, line int, other_doc long, other_line int, remoteness long"


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to buckets in a count table of fixed size ``WORD_CELLS``, regardless of vocabulary size."""
    return (hashes >> (64 - _CELL_BITS)).view(np.int64)


def _size_class(size: np.ndarray) -> np.ndarray:
    return np.frexp(size * size)[1].astype(np.int64)


def _hash_token_with_size(token: np.ndarray, size_class: np.ndarray) -> np.ndarray:
    return mix_hash64(token + size_class.view(np.uint64) * GOLDEN_RATIO_64).view(
        np.int64
    )


def rarity_ranks(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the rank of each of the ``word_buckets`` by ascending frequency, and the number of rare buckets."""
    ranks = np.empty(WORD_CELLS, np.uint32)
    ranks[np.argsort(counts)] = np.arange(WORD_CELLS, dtype=np.uint32)
    return ranks, int((counts <= COMMON_WORD_COUNT).sum())


def build_prefix_postings(
    tokens: np.ndarray,
    sizes: np.ndarray,
    n_rare: np.ndarray,
    jaccard: JaccardThreshold,
    token_filter: HashFilter | None = None,
) -> Records:
    """Build prefix postings for concatenated sets of ``sizes`` tokens, sorted rarest first with ``n_rare`` rare tokens.

    Each posting holds the index of its ``set``, that set's size, and its ``token``, which may encode a word pair. Its
    position determines ``largest``, the maximum size of a matching set whose first common token is this one, and
    ``lead``: two sets differ in at least the sum of their postings' leads before their first common token.
    """
    prefix = jaccard.prefix(sizes) * (sizes > 0)
    n_singles = prefix
    first_pair = np.zeros_like(sizes)
    n_pairs = np.zeros_like(sizes)
    if jaccard.shares_pairs:
        is_long = sizes >= LONG_LINE_WORDS
        n_singles = np.minimum(prefix, n_rare) * (
            jaccard.smallest_partner(sizes) < LONG_LINE_WORDS
        )
        # A short line only needs pairs for matches that lack all of its rare words, each of which breaks just one pair.
        first_pair = np.minimum(prefix, n_rare) * ~is_long
        n_pairs = np.minimum(2 * prefix - first_pair, sizes) - first_pair
    lengths = np.append(n_singles, n_pairs)
    offsets = counts_to_offsets(sizes)
    set_ids = np.repeat(np.tile(np.arange(len(sizes)), 2), lengths)
    position = concat_ranges(np.append(np.zeros_like(sizes), first_pair), lengths)
    token_idx, last_idx, pairs_offset = (
        offsets[set_ids] + position,
        offsets[set_ids + 1] - 1,
        n_singles.sum(),
    )
    token = tokens[token_idx]
    token[pairs_offset:] += (
        tokens[np.minimum(token_idx[pairs_offset:] + 1, last_idx[pairs_offset:])]
        * GOLDEN_RATIO_64
    )
    if token_filter:
        selected = np.flatnonzero(
            token_filter.may_hold(
                _hash_token_with_size(token, _size_class(sizes)[set_ids])
            )
        )
        set_ids, position, token_idx, last_idx, token = (
            values[selected]
            for values in (set_ids, position, token_idx, last_idx, token)
        )
        pairs_offset = np.searchsorted(selected, pairs_offset)

    size = sizes[set_ids]
    lead = position.copy()
    pair_slice = slice(pairs_offset, None)
    lead[pair_slice] = first_pair[set_ids[pair_slice]]
    max_size = jaccard.largest_partner(size, lead)
    if jaccard.shares_pairs:
        max_size_by_pairs = jaccard.largest_partner_by_pairs(
            size[pair_slice], position[pair_slice] + lead[pair_slice]
        )
        max_size[pair_slice] = np.minimum(max_size[pair_slice], max_size_by_pairs)
        lead[pair_slice] += (position[pair_slice] - lead[pair_slice]) // 3

    bits = tokens & np.uint64(127)
    # A shift by 64 or more gives zero, so each token sets one bit in exactly one half of the sketch.
    low, high = (
        np.bitwise_xor.accumulate(np.uint64(1) << shift)
        for shift in (bits, bits ^ np.uint64(64))
    )
    sketches = {
        "sketch_low": low[token_idx] ^ low[last_idx],
        "sketch_high": high[token_idx] ^ high[last_idx],
    }
    return {
        "set": set_ids,
        "token": token,
        "size": size,
        "lead": lead,
        "largest": max_size,
    } | sketches


def sampling_interval(list_size: int) -> int:
    """Return N such that sampling one in N documents detects the tokens that would fill a posting list."""
    return max(list_size // _DRAWS_PER_LIST, 1)


class LineIndex:
    """Prefix index for finding earlier similar lines in a corpus, given the ``counts`` of its ``word_buckets``.

    The search methods take documents with doc_id, text and ``skipped``, the line numbers to exclude, if any. The
    postings of a hot token are sharded into lists of about ``list_size``, which go to different tasks. Hot tokens are
    detected from ``drawn``, a sample of one in every ``sampling_interval`` documents.
    """

    def __init__(
        self,
        drawn: DataFrame,
        counts: np.ndarray,
        jaccard: JaccardThreshold,
        min_words: int,
        list_size: int,
    ):
        self._jaccard = jaccard
        self._min_words = min_words
        self._layout = PackedRecords(
            _POSTING, int(jaccard.prefix(counts.sum())) // list_size + 1
        )
        self._ranks = drawn.sparkSession.sparkContext.broadcast(rarity_ranks(counts))
        self._lists = drawn.sparkSession.sparkContext.broadcast(
            self._lists_by_cell(drawn, list_size)
        )

    def _lists_by_cell(self, drawn: DataFrame, list_size: int) -> np.ndarray:
        """Return the number of shards for each token's posting list, in a table indexed by token hash."""

        def extract_tokens(chunk: pa.RecordBatch) -> dict:
            return {"token": self._prefixes(chunk)["token"].view(np.int64)}

        n_shards = F.ceil(
            F.count("*") * sampling_interval(list_size) / list_size
        ).alias("lists")
        hot_tokens = (
            map_chunks(drawn, extract_tokens, "token long")
            .groupBy("token")
            .agg(n_shards)
            .filter("lists > 1")
        )
        buckets = (
            hot_tokens.groupBy(F.expr(f"token & {_LIST_CELLS - 1} AS cell"))
            .agg(F.max("lists").alias("lists"))
            .toArrow()
        )
        shard_counts = np.ones(_LIST_CELLS, np.int32)
        shard_counts[buckets["cell"].to_numpy()] = buckets["lists"].to_numpy()
        return shard_counts

    def _lists_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._lists.value[tokens.view(np.int64) & (_LIST_CELLS - 1)]

    def likeliest_partners(self, docs: DataFrame) -> DataFrame:
        """Return one candidate for each line that may match an earlier one: doc_id, line, other_doc, other_line.

        Each posting's scan stops at its first strong candidate, so the cost is roughly linear in the size of a
        near-duplicate cluster. The candidate is null if none was found but the line only scanned part of a sharded
        posting list. Lines missing from the result have no match.
        """
        packed = docs.mapInArrow(
            lambda batches: self._post(batches, None), self._layout.schema
        )
        candidates = self._meetings(packed, ListScan.likeliest)
        closest = (
            F.min_by(name, "remoteness").alias(name)
            for name in ("other_doc", "other_line")
        )
        return candidates.groupBy("doc_id", "line").agg(*closest)

    def all_partners(self, lines: DataFrame, docs: DataFrame) -> DataFrame:
        """Pair each of ``lines`` (doc_id, line, text) with every earlier line in ``docs`` that passes the filters."""
        token_filter = HashFilter(map_chunks(lines, self._wanted_tokens, "hash long"))
        indexed = docs.mapInArrow(
            lambda batches: self._post(batches, token_filter), self._layout.schema
        )
        probes = lines.mapInArrow(
            lambda batches: self._layout.pack(map(self._probes, iter_chunks(batches))),
            self._layout.schema,
        )
        return (
            self._meetings(indexed.unionByName(probes), ListScan.exhaustive)
            .drop("remoteness")
            .distinct()
        )

    def _meetings(
        self, packed: DataFrame, search: Callable[["ListScan"], Batches]
    ) -> DataFrame:
        jaccard = self._jaccard
        return self._layout.per_bucket(
            packed, lambda postings: search(ListScan(postings, jaccard)), _MEETINGS
        )

    def _prefixes(
        self, chunk: pa.RecordBatch, token_filter: HashFilter | None = None
    ) -> Records:
        """Build the postings for a chunk's lines, each with its ``row`` in the chunk, doc_id and ``line`` number."""
        (ranks, n_rare_buckets), words = self._ranks.value, Words(
            chunk["text"], ALPHANUMERIC
        )
        _, words_per_line, lines_per_text = words.lines()
        is_eligible = words_per_line >= self._min_words
        if "skipped" in chunk.column_names:
            skipped = chunk["skipped"]
            doc_offsets = np.repeat(
                counts_to_offsets(lines_per_text)[:-1],
                skipped.value_lengths().fill_null(0),
            )
            is_eligible[doc_offsets + skipped.flatten().to_numpy()] = False
        hashes = words.hashes[np.repeat(is_eligible, words_per_line)]
        # A token is a word's hash with the leading bits replaced by their rank, so tokens sort rarest first.
        tokens = ranks.take(word_buckets(hashes)).astype(np.uint64) << _TAG_BITS
        tokens |= hashes & np.uint64((1 << _TAG_BITS) - 1)
        tokens, sizes = sort_unique_segments(
            tokens, words_per_line * is_eligible, _CELL_BITS + _TAG_BITS
        )
        if (is_short := is_eligible & (sizes < self._min_words)).any():
            tokens = tokens[np.repeat(~is_short, sizes)]
            sizes = sizes * ~is_short

        n_rare = segment_sums(tokens < n_rare_buckets << _TAG_BITS, sizes, np.int64)
        postings = build_prefix_postings(
            tokens, sizes, n_rare, self._jaccard, token_filter
        )
        row, line = (
            values[postings["set"]]
            for values in (
                segment_ids(lines_per_text),
                concat_ranges(0, lines_per_text),
            )
        )
        return postings | {
            "row": row,
            "doc_id": chunk["doc_id"].to_numpy()[row],
            "line": line,
        }

    def _addressed(self, postings: Records, part: np.ndarray) -> Records:
        list_hash = mix_hash64(
            postings["token"] + part.view(np.uint64) * GOLDEN_RATIO_64
        )
        postings = postings | {"list": list_hash}
        fields = {
            name: postings[name].astype(dtype, copy=False)
            for name, dtype in _POSTING.items()
        }
        return fields | {"bucket": ((list_hash >> 32) * self._layout.buckets) >> 32}

    def _post(
        self, batches: Batches, token_filter: HashFilter | None
    ) -> Iterator[pa.RecordBatch]:
        """Assign each posting to one shard of its token. Without a filter, mark those in sharded lists as probes."""

        def assign_shards(chunk: pa.RecordBatch) -> Records:
            postings = self._prefixes(chunk, token_filter)
            n_shards = self._lists_of(postings["token"])
            shard_ids = np.zeros(len(n_shards), np.int64)
            hot_idx = np.flatnonzero(n_shards > 1)
            shard_ids[hot_idx] = (
                _line_hashes(postings["doc_id"][hot_idx], postings["line"][hot_idx])
                % n_shards[hot_idx]
            )
            return self._addressed(
                postings | {"is_probe": (n_shards > 1) & (token_filter is None)},
                shard_ids,
            )

        return self._layout.pack(map(assign_shards, iter_chunks(batches)))

    def _probes(self, chunk: pa.RecordBatch) -> Records:
        """Build probe postings for individual lines, replicated to every shard of their tokens."""
        postings = self._prefixes(chunk)
        n_shards = self._lists_of(postings["token"])
        replicas = select(postings, segment_ids(n_shards))
        replicas |= {
            "line": chunk["line"].to_numpy()[replicas["row"]],
            "is_probe": np.ones(len(replicas["row"]), bool),
        }
        return self._addressed(replicas, concat_ranges(0, n_shards))

    def _wanted_tokens(self, chunk: pa.RecordBatch) -> dict:
        """Hash each prefix token of the given lines with every size class that a matching line could have."""
        postings = self._prefixes(chunk)
        min_class = _size_class(self._jaccard.smallest_partner(postings["size"]))
        n_classes = np.maximum(_size_class(postings["largest"]) - min_class + 1, 0)
        return {
            "hash": _hash_token_with_size(
                np.repeat(postings["token"], n_classes),
                concat_ranges(min_class, n_classes),
            )
        }


def _line_hashes(doc_ids: np.ndarray, lines: np.ndarray) -> np.ndarray:
    return (
        mix_hash64(doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + lines.astype(np.uint64))
        >> 32
    ).view(np.int64)


class ListScan:
    """Scans a bucket's postings, sorted by posting list and line size so that the length filter is a range lookup."""

    def __init__(self, postings: Records, jaccard: JaccardThreshold):
        # Break size ties pseudo-randomly so that each line in a large near-duplicate cluster soon finds an earlier one.
        tiebreak = (
            _line_hashes(postings["doc_id"], postings["line"]).view(np.uint64) >> 16
        )
        keys = self._key(postings["list"], postings["size"]) | tiebreak
        order = np.argsort(keys)
        is_list_start = changes(keys[order] >> 32)
        # Many lists contain a single posting and cannot produce a pair.
        order = order[
            ~(is_list_start & np.roll(is_list_start, -1)) | postings["is_probe"][order]
        ]
        self._keys = keys[order]
        self._postings = select(postings, order)
        self._jaccard = jaccard
        self._sizes, self._largest = (
            self._postings[name].astype(np.int64) for name in ("size", "largest")
        )
        self._lead = self._postings["lead"]
        # Upper bound on how many of the remaining words can differ in a match; the 2 covers rounding of the overlap.
        self._slack = (
            self._allowed(self._sizes, self._largest) + 2 - self._lead
        ).astype(np.int32)

    @staticmethod
    def _key(list_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (list_ids.astype(np.uint64) << 32) | (
            np.clip(sizes, 0, 0xFFFF).astype(np.uint64) << 16
        )

    def _allowed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return size + other_size - 2 * self._jaccard.overlap(size, other_size)

    def likeliest(self) -> Iterator[pa.RecordBatch]:
        """Yield each posting's best candidate before early stopping, and a row with a null candidate for each probe."""
        probes = np.flatnonzero(self._postings["is_probe"])
        rows = self._meetings(probes, probes, np.zeros_like(probes))
        null_columns = [pa.nulls(len(rows), column.type) for column in rows.columns[2:]]
        yield pa.record_batch([*rows.columns[:2], *null_columns], schema=rows.schema)

        count = len(self._sizes)
        n_candidates = np.zeros(count, np.int64)
        is_done = np.zeros(count, bool)
        best = np.full(count, np.iinfo(np.int64).max)
        for probe_idx, other_idx, difference in self._candidates(
            np.arange(count), is_done
        ):
            np.add.at(n_candidates, probe_idx, 1)
            np.minimum.at(
                best, probe_idx, difference.astype(np.int64) << 32 | other_idx
            )
            is_likely_match = 3 * difference <= 2 * self._allowed(
                self._sizes[probe_idx], self._sizes[other_idx]
            )
            is_done[
                probe_idx[
                    is_likely_match | (n_candidates[probe_idx] >= _DOUBTFUL_CANDIDATES)
                ]
            ] = True
        found_idx = np.flatnonzero(n_candidates)
        yield self._meetings(
            found_idx, best[found_idx] & 0xFFFFFFFF, best[found_idx] >> 32
        )

    def exhaustive(self) -> Iterator[pa.RecordBatch]:
        """Yield all candidate pairs between probes and non-probe postings."""
        is_probe = self._postings["is_probe"]
        for probe_idx, other_idx, difference in self._candidates(
            np.flatnonzero(is_probe), np.zeros(len(is_probe), bool)
        ):
            is_indexed = ~is_probe[other_idx]
            yield self._meetings(
                probe_idx[is_indexed], other_idx[is_indexed], difference[is_indexed]
            )

    def _candidates(
        self, probes: np.ndarray, is_done: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan the list range allowed by each probe's size and position in growing batches, until the probe is done."""
        list_ids = self._postings["list"][probes]
        cursor = np.searchsorted(
            self._keys,
            self._key(list_ids, self._jaccard.smallest_partner(self._sizes[probes])),
        )
        end = np.searchsorted(
            self._keys,
            self._key(list_ids, self._largest[probes]) | np.uint64(0xFFFF),
            "right",
        )
        batch_size = 32
        while (is_active := (cursor < end) & ~is_done[probes]).any():
            probes, cursor, end = probes[is_active], cursor[is_active], end[is_active]
            steps = np.minimum(end - cursor, batch_size)
            split_points = np.flatnonzero(changes(np.cumsum(steps) // _PAIRS_PER_STEP))[
                1:
            ]
            yield from map(
                self._filtered,
                *(np.split(values, split_points) for values in (probes, cursor, steps)),
            )
            cursor, batch_size = cursor + steps, min(2 * batch_size, _PAIRS_PER_STEP)

    def _filtered(
        self, probes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (probe, earlier line's posting) pairs that pass all filters, and a lower bound on their difference."""
        doc, line, low, high = (
            self._postings[name]
            for name in ("doc_id", "line", "sketch_low", "sketch_high")
        )
        other_idx = concat_ranges(starts, counts)
        # The low half of the sketch is enough to prune most pairs.
        partial_diff = self._lead.take(other_idx) + np.bitwise_count(
            np.repeat(low[probes], counts) ^ low.take(other_idx)
        )
        pair_idx = np.flatnonzero(
            partial_diff <= np.repeat(self._slack[probes], counts)
        )
        probe_idx = probes[np.searchsorted(np.cumsum(counts), pair_idx, "right")]
        other_idx = other_idx[pair_idx]
        is_earlier = (doc[other_idx] < doc[probe_idx]) | (
            (doc[other_idx] == doc[probe_idx]) & (line[other_idx] < line[probe_idx])
        )
        probe_idx = probe_idx[is_earlier]
        other_idx = other_idx[is_earlier]

        difference = (
            partial_diff[pair_idx[is_earlier]]
            + self._lead[probe_idx]
            + np.bitwise_count(high[probe_idx] ^ high[other_idx])
        )
        passes = self._sizes[probe_idx] <= self._largest[other_idx]
        passes &= difference <= self._allowed(
            self._sizes[probe_idx], self._sizes[other_idx]
        )
        return probe_idx[passes], other_idx[passes], difference[passes]

    def _meetings(
        self, probe_idx: np.ndarray, other_idx: np.ndarray, difference: np.ndarray
    ) -> pa.RecordBatch:
        doc = self._postings["doc_id"]
        line = self._postings["line"]
        distance_key = (difference.astype(np.int64) << 32) | _line_hashes(
            doc[other_idx], line[other_idx]
        )
        columns = {
            "doc_id": doc[probe_idx],
            "line": line[probe_idx],
            "other_doc": doc[other_idx],
            "other_line": line[other_idx],
        }
        return pa.record_batch(columns | {"remoteness": distance_key})
