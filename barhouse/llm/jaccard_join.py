"""Cluster near-duplicate documents with an exact Jaccard join on word shingles, using adaptive prefix filtering.

This follows Wang, Li and Feng, "Can We Beat the Prefix Filtering?". With tokens sorted rarest first, two similar sets
share at least one prefix token. Extending both prefixes by one token guarantees one more match, so each document uses
the prefix length with the lowest estimated cost, and only candidates with the required number of matches are verified.

Only connected components are needed, so pairs that are already connected are skipped. Identical sets are deduplicated
first. Each document is then compared with the leader (the most typical document) of each of its prefix tokens, which
connects a cluster of near-duplicates in linear work. The remaining cross-group postings are joined exhaustively.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from barhouse.llm.exchange import Records
from barhouse.llm.shingle_sets import summarise_shingle_sets, map_shared_shingles
from barhouse.llm.similarity import JaccardThreshold
from barhouse.llm.words import select_id_and_text
from barhouse.operators.components import connected_components
from barhouse.operators.lookup import broadcast_if_small, join_lookup
from barhouse.workspace import stored

MAX_MATCHES = 8
BUCKET_SIZE = 500_000
# Cost model: verifying this many shingles of a candidate costs about as much as one row of the prefix join.
_SHINGLES_PER_JOIN_ROW = 16
_SKETCH_WORDS = 8
_POSTINGS_PER_SALT = 10_000
_PAIRS_PER_SALT = 20_000

_PROBE_COLUMNS = ("doc_id", "size", "position", "component", "matches")
_SETS = """doc_id long, size long, n_unique long, matches long, oddness double,
           sketch array<long>, prefix array<long>, shared array<long>"""


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per doc_id with ``n_shingles`` and ``component_id``, the smallest doc_id in its component.

    Words are runs of non-whitespace characters with A-Z lowercased. Each document is represented by its set of
    ``width``-word shingles, compared by 64-bit hash. A shorter text is a single shingle, and a text without words
    matches nothing. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``bucket_size``
    only controls task size.

    Rows that share a doc_id are treated as one document, using the text with the greatest hash. Rows with a null doc_id
    are dropped. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    jaccard = JaccardThreshold(threshold)
    members, sets = _build_members_and_sets(docs, jaccard, width, bucket_size)
    roots = _cluster_similar_sets(sets, jaccard).toDF("first_copy", "root")
    labelled = join_lookup(members, roots, ["first_copy"], "left", is_stored=True)
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, first_copy) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the rows with the smallest doc_id in each near-duplicate group, and all rows with a null doc_id."""
    duplicates = (
        near_duplicate_groups(docs, threshold, width)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    duplicates = broadcast_if_small(stored(duplicates, "near-duplicates"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets, as defined in ``near_duplicate_groups``, and a document-to-set mapping.

    Each link has a doc_id, a smaller ``other_id`` and their ``similarity``, with sets identified by their smallest
    doc_id. The second DataFrame maps every doc_id to its ``first_copy``. The number of links is quadratic in the size
    of a near-duplicate cluster.
    """
    jaccard = JaccardThreshold(threshold)
    members, sets = _build_members_and_sets(docs, jaccard, width, BUCKET_SIZE)
    cross_group = _filter_cross_group_postings(
        _postings(sets), sets.select("doc_id", "size").limit(0), jaccard
    )
    return _verified(
        _pair_across_groups(cross_group, jaccard), sets, jaccard
    ), members.select("doc_id", "first_copy")


def _build_members_and_sets(
    docs: DataFrame, jaccard: JaccardThreshold, width: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set size and ``first_copy``, and the distinct sets that may match (schema ``_SETS``)."""
    docs = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )
    summaries = stored(
        summarise_shingle_sets(docs, width, bucket_size), "shingle-digests"
    )
    members = _with_first_copy(summaries)
    canonical = members.filter("doc_id = first_copy")
    duplicates = summaries.select("doc_id", "version").join(
        canonical, ["doc_id", "version"], "left_anti"
    )
    texts = docs.join(
        broadcast_if_small(stored(duplicates, "copies")),
        ["doc_id", "version"],
        "left_anti",
    )
    sets = map_shared_shingles(
        texts, canonical, width, bucket_size, partial(_plan_prefixes, jaccard), _SETS
    )
    return members.drop("draw"), stored(sets, "shingle-sets")


def _with_first_copy(summaries: DataFrame) -> DataFrame:
    """Return one row per document, adding ``first_copy``, the smallest doc_id with an identical shingle set."""
    digest_cols = ["size", "digest_low", "digest_high"]
    deduped = summaries.groupBy("doc_id").agg(
        F.max(F.struct("version", *digest_cols, "draw")).alias("latest")
    )
    documents = stored(deduped.select("doc_id", "latest.*"), "document-digests")
    groups = (
        documents.filter("size > 0")
        .groupBy(digest_cols)
        .agg(F.expr("min(doc_id) AS first"), F.expr("count(*) AS n"))
    )
    joined = join_lookup(
        documents, groups.filter("n > 1").drop("n"), digest_cols, "left"
    )
    return joined.selectExpr(
        "doc_id", "version", "size", "draw", "coalesce(first, doc_id) AS first_copy"
    )


def choose_min_matches(
    jaccard: JaccardThreshold,
    frequencies: np.ndarray,
    witness_tags: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Choose, for each set, the required number of matching prefix tokens that minimises its estimated cost.

    ``frequencies`` and ``witness_tags`` describe each set's ``counts`` shared tokens, rarest first. A longer prefix
    joins more postings (counted) but leaves fewer candidates (estimated). The estimate treats the witness of each token
    in the minimum prefix as a sample of the other sets containing that token. Those sets remain candidates as long as
    the same witness appears on enough prefix tokens. Chance matches are therefore pruned, while near-duplicates, which
    no prefix would prune, do not cause a longer prefix to be chosen.
    """
    min_prefix = jaccard.prefix(sizes) - (sizes - counts)
    max_prefix = np.clip(min_prefix + MAX_MATCHES - 1, 0, counts)
    token_idx = concat_ranges(counts_to_offsets(counts)[:-1], max_prefix)
    set_ids = segment_ids(max_prefix)
    # The smallest required match count at which each token is included in its set's prefix.
    prefix_level = concat_ranges(2 - min_prefix, max_prefix)
    other_counts = frequencies[token_idx] - 1
    witness_keys, witness_idx = np.unique(
        set_ids << 16 | witness_tags[token_idx], return_inverse=True
    )
    in_min_prefix = prefix_level <= 1
    weights = np.bincount(witness_idx, other_counts * in_min_prefix) / np.maximum(
        np.bincount(witness_idx, in_min_prefix), 1
    )

    def estimate_cost(matches: int) -> np.ndarray:
        in_prefix = prefix_level <= matches
        join_rows = np.bincount(set_ids, other_counts * in_prefix, len(sizes))
        is_candidate = np.bincount(witness_idx, in_prefix) >= matches
        n_candidates = np.bincount(
            witness_keys >> 16, weights * is_candidate, len(sizes)
        )
        cost = join_rows + n_candidates * sizes / _SHINGLES_PER_JOIN_ROW
        return np.where(matches <= jaccard.smallest_partner(sizes), cost, np.inf)

    return (
        np.argmin(
            [estimate_cost(matches) for matches in range(1, MAX_MATCHES + 1)], axis=0
        )
        + 1
    )


def _plan_prefixes(
    jaccard: JaccardThreshold, records: Records, counts: np.ndarray
) -> dict:
    """Build a row for each set with a shared token in its prefix. Tokens unique to a set are only counted."""
    starts = counts_to_offsets(counts)[:-1]
    ids = records["doc_id"][starts]
    sizes = records["size"][starts].astype(np.int64)
    can_match = counts >= jaccard.smallest_partner(sizes)
    token_mask = np.repeat(can_match, counts)
    shingles, frequencies, witness_tags = (
        records[name][token_mask] for name in ("shingle", "frequency", "witness")
    )
    ids = ids[can_match]
    sizes = sizes[can_match]
    counts = counts[can_match]
    shingles = shingles.view(np.int64)

    # Index the longest prefix that any other set may require.
    prefix_lengths = np.minimum(
        jaccard.prefix(sizes, MAX_MATCHES) - (sizes - counts), counts
    )
    in_prefix = np.arange(len(shingles)) < np.repeat(
        counts_to_offsets(counts)[:-1] + prefix_lengths, counts
    )
    sketch = np.zeros((len(ids), _SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketch,
        (segment_ids(counts), (shingles >> 6) % _SKETCH_WORDS),
        1 << (shingles & 63),
    )
    return {
        "doc_id": ids,
        "size": sizes,
        "n_unique": sizes - counts,
        "matches": choose_min_matches(
            jaccard, frequencies, witness_tags, counts, sizes
        ),
        "oddness": (sizes - counts + segment_sums(1 / frequencies, counts)) / sizes,
        "sketch": to_list_array(sketch.ravel(), np.full(len(ids), _SKETCH_WORDS)),
        "prefix": to_list_array(shingles[in_prefix], prefix_lengths),
        "shared": to_list_array(shingles, counts),
    }


def _postings(sets: DataFrame) -> DataFrame:
    postings = sets.selectExpr(
        "* EXCEPT (prefix, shared)", "posexplode(prefix) AS (place, token)"
    )
    return postings.selectExpr("* EXCEPT (place)", "n_unique + place AS position")


def _cluster_similar_sets(sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Map each linked set (``node``) to the smallest doc_id in its group (``root``). Roots have no row of their own."""
    postings = _postings(sets)
    cross_group = postings.selectExpr("*", "doc_id AS component", "true AS is_outsider")
    roots, prev_join_rows = None, float("inf")
    while True:
        roots = _merge_components(
            roots, _verified(_pair_with_leaders(cross_group, jaccard), sets, jaccard)
        )
        cross_group = _filter_cross_group_postings(postings, roots, jaccard)
        n_postings, join_rows = cross_group.selectExpr(
            "count(*)", "sum(IF(is_outsider, double(list_size), 0))"
        ).first()
        if not n_postings:
            return roots
        # Another leader round is only worthwhile while the exhaustive join is large and each round keeps shrinking it.
        if join_rows <= 100 * n_postings or join_rows > prev_join_rows / 2:
            return _merge_components(
                roots,
                _verified(_pair_across_groups(cross_group, jaccard), sets, jaccard),
            )
        prev_join_rows = join_rows


def _merge_components(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    links = links.drop("similarity")
    return connected_components(links if roots is None else links.union(roots))


def _filter_cross_group_postings(
    postings: DataFrame, roots: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Keep postings whose token spans several groups, setting ``is_outsider`` on those outside its largest group.

    A document is pruned if all of these postings fail the positional filter, meaning that none is early enough to be
    the first common token, even with the smallest set in the token's posting list.
    """
    labelled = postings.join(
        broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
    )
    labelled = labelled.selectExpr(
        "* EXCEPT (root)", "coalesce(root, doc_id) AS component"
    )
    group_stats = labelled.groupBy("token", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    token_stats = group_stats.groupBy("token").agg(
        F.expr("max_by(component, count) AS largest"),
        F.expr("min(size) AS least_size"),
        F.expr("sum(count) AS list_size"),
        F.expr("count(*) AS groups"),
    )
    joined = join_lookup(
        labelled, token_stats.filter("groups > 1").drop("groups"), ["token"]
    )
    can_be_first_match = F.col("position") <= F.col("size") - jaccard.overlap(
        F.col("size"), F.col("least_size")
    )
    eligible = joined.withColumn(
        "hopeful", F.bool_or(can_be_first_match).over(Window.partitionBy("doc_id"))
    ).filter("hopeful")
    flagged = eligible.selectExpr(
        "* EXCEPT (largest, least_size, hopeful)", "component <> largest AS is_outsider"
    )
    return stored(flagged, "contested-tokens")


def _passes_prefix_filter(jaccard: JaccardThreshold) -> Column:
    """Check that a posting and its ``other`` are in different groups and pass the length and prefix filters."""
    size = F.col("size")
    other_size = F.col("other.size")
    min_overlap = jaccard.overlap(size, other_size)
    return (
        (F.col("component") != F.col("other.component"))
        & (F.least(size, other_size) >= min_overlap)
        & (F.col("position") < size - min_overlap + F.col("matches"))
        & (F.col("other.position") < other_size - min_overlap + F.col("matches"))
    )


def _pair_with_leaders(postings: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Pair each posting with its token's leader: the ``is_outsider`` document whose shingles are most widely shared."""
    leader = F.min(
        F.struct("oddness", "doc_id", "size", "position", "component")
    ).alias("other")
    leaders = postings.filter("is_outsider").groupBy("token").agg(leader)
    return join_lookup(
        postings, stored(leaders, "token-leaders"), ["token"], is_stored=True
    ).filter(_passes_prefix_filter(jaccard))


def _pair_across_groups(postings: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Join each ``is_outsider`` posting to other groups' postings on token, salting long posting lists."""
    n_salts = f"ceil(list_size / {_POSTINGS_PER_SALT})"
    posting = F.struct(*_PROBE_COLUMNS, "is_outsider", "n_unique", "sketch").alias(
        "posting"
    )
    join_input = postings.select("token", "list_size", posting)
    indexed = join_input.selectExpr(
        "token", f"pmod(xxhash64(posting.doc_id), {n_salts}) AS salt", "posting AS one"
    )
    probes = join_input.filter("posting.is_outsider").selectExpr(
        "token", f"explode(sequence(0, {n_salts} - 1)) AS salt", "posting AS two"
    )
    pairs = indexed.join(probes, ["token", "salt"]).filter(
        "NOT one.is_outsider OR one.doc_id < two.doc_id"
    )
    # The probe side varies by token, so always take the required match count from the larger doc_id.
    later_doc_cols = (
        f"IF(one.doc_id > two.doc_id, one.{name}, two.{name}) AS {name}"
        for name in _PROBE_COLUMNS
    )
    # Each differing bit in the parity sketches of the shared shingles implies a shingle that only one set contains.
    hamming_distance = "aggregate(zip_with(one.sketch, two.sketch, (a, b) -> bit_count(a ^ b)), 0, (sum, bits) -> sum + bits)"
    difference = f"one.n_unique + two.n_unique + {hamming_distance} AS difference"
    pairs = pairs.selectExpr(
        *later_doc_cols, "IF(one.doc_id > two.doc_id, two, one) AS other", difference
    )
    size = F.col("size")
    other_size = F.col("other.size")
    passes_sketch_filter = F.col(
        "difference"
    ) <= size + other_size - 2 * jaccard.overlap(size, other_size)
    return pairs.filter(_passes_prefix_filter(jaccard) & passes_sketch_filter)


def _verified(
    meetings: DataFrame, sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the pairs that share enough prefix tokens and whose exact Jaccard similarity meets the threshold."""
    match_counts = meetings.groupBy(
        "doc_id", "matches", F.col("other.doc_id").alias("other_id")
    ).count()
    pairs = stored(
        match_counts.filter("count >= matches").select("doc_id", "other_id"),
        "candidate-pairs",
    )
    other_sets = sets.selectExpr(
        "doc_id AS other_id", "size AS other_size", "shared AS other_shared"
    )
    joined = join_lookup(
        pairs, other_sets, ["other_id"], rows_per_salt=_PAIRS_PER_SALT, is_stored=True
    )
    joined = joined.join(sets.select("doc_id", "size", "shared"), "doc_id")
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    links = joined.filter(
        overlap >= jaccard.overlap(F.col("size"), F.col("other_size"))
    )
    similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
    return stored(
        links.select("doc_id", "other_id", similarity.alias("similarity")), "links"
    )
