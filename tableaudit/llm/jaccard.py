"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. Two sets that meet the threshold t share at least one shingle
among the first n - ceil(t * n) + 1 of each, and at least m if those prefixes are extended by m - 1. Each document uses
the m with the lowest estimated cost, and only pairs with that many prefix matches are verified. Shingles are compared
by 63-bit fingerprints.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.arrays import (
    in_slices,
    list_array,
    list_sums,
    lengths_to_offsets,
    ranges,
    run_starts,
    hash_integers,
    split_words,
)
from tableaudit.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    aggregate_corpus_counts,
    decode_packets,
    encode_packets,
    get_shard_ids,
)
from tableaudit.llm.rows import wrap_doc_struct, find_duplicate_ids, unwrap_doc_struct
from tableaudit.operators.components import connected_components
from tableaudit.operators.frames import with_sql_columns, row_hash_sql, aggregate_by
from tableaudit.operators.lookup import Lookup, fully_salted_join
from tableaudit.operators.ordering import (
    first_per_group,
    with_row_number,
    top_per_group,
)
from tableaudit.sources.scratch import Scratch, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_MATCHES = 8
HUBS_PER_DOCUMENT = 3

# Approximate cost of processing one prefix match, relative to verifying one shingle.
_MATCH_COST = 10
# Each shingle's posting list is split into chunks of about this size for the self-join.
_POSTINGS_PER_CHUNK = 256
_SHORT_POSTING_LIST_SIZE = 32
_PARITY_WORDS = 4
_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest bigint, n_shared bigint, matches bigint, "
    "prefix array<bigint>, shared array<bigint>, parity array<bigint>"
)


class SimilarPairs(NamedTuple):
    """Similar `pairs` of distinct shingle sets, each represented by its smallest id, and exact duplicates (`copies`)."""

    pairs: DataFrame
    copies: DataFrame


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarPairs:
    """Return the similarity graph's edges: pairs (`doc_id`, `other_id`, `jaccard`) and copies (`doc_id`, `other_id`).

    The pair count is quadratic in the size of a near-duplicate cluster. Use `find_similarity_components` if only the
    clusters are needed.
    """
    with Scratch() as scratch:
        prefix_join = _PrefixJoin(docs, shingle_words, threshold, scratch)
        pairs = prefix_join.verified(
            prefix_join.candidates(
                with_sql_columns(prefix_join.postings, label="doc_id")
            )
        )
        return SimilarPairs(stored(pairs), stored(prefix_join.copies))


def find_similarity_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's shingle set contains the distinct sequences of `shingle_words` words in its full, ASCII-lowercased
    text; a shorter text yields one shingle. Two sets share an edge if their Jaccard similarity is at least
    `threshold`. Null, empty and blank texts have an empty set and, like rows with a null id, have no edges. Rows with
    the same id form one node. Other columns are ignored, and empty input returns no rows.

    Each document is first compared with a few representative documents (hubs) that share a prefix shingle with it,
    which connects a near-duplicate cluster in linear time. The full join then only pairs documents that aren't
    connected yet.
    """
    with Scratch() as scratch:
        prefix_join = _PrefixJoin(docs, shingle_words, threshold, scratch)
        initial_components = connected_components(
            prefix_join.verified(prefix_join.likeliest_candidates()).drop("jaccard"),
            scratch,
        )
        initial_components = initial_components.withColumnRenamed("id", "doc_id")
        labelled_postings = with_sql_columns(
            prefix_join.postings.join(initial_components, "doc_id", "left"),
            label="coalesce(component_id, doc_id)",
        )
        cross_component_edges = prefix_join.verified(
            prefix_join.candidates(
                scratch.store(labelled_postings.drop("component_id"))
            )
        ).drop("jaccard")
        components = connected_components(
            initial_components.union(cross_component_edges).union(prefix_join.copies),
            scratch,
        )
        doc_components = prefix_join.sets.select("doc_id", "n_shingles").join(
            components.toDF(*initial_components.columns), "doc_id", "left"
        )
        return stored(
            with_sql_columns(
                doc_components, component_id="coalesce(component_id, doc_id)"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each component of `find_similarity_components`, preserving all columns.

    Duplicate rows are reduced to one. Different texts with the same id are evaluated separately, so an id collision
    never drops an unrelated text. All rows with a null id are kept.
    """
    if find_duplicate_ids(docs.filter("doc_id IS NOT NULL")).row_count:
        wrapped_docs = wrap_doc_struct(
            docs.filter("doc_id IS NOT NULL"),
            id="doc_id",
            spelling="xxhash64(text)",
            content=row_hash_sql(docs),
        )
        versions = with_row_number(
            first_per_group(wrapped_docs, ["id", "spelling"], "content"),
            ["id", "spelling"],
            "doc_id",
        )
        deduplicated = drop_near_duplicates(
            versions.select("doc", "doc_id", "doc.text"), shingle_words, threshold
        )
        return unwrap_doc_struct(deduplicated).union(docs.filter("doc_id IS NULL"))
    duplicates = find_similarity_components(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    return Lookup(duplicates.select("doc_id"), ["doc_id"]).join(docs, "left_anti")


class _PrefixJoin:
    """Stages of the prefix-filter join. In the SQL, `x` and `y` are postings of the same shingle in two prefixes."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, scratch: Scratch
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._scratch = scratch
        self.sets = _build_shingle_sets(docs, shingle_words, self._threshold, scratch)
        self._joinable = self.sets.filter("matches > 0 AND doc_id IS NOT NULL")

        set_key_columns = ["digest", "n_shingles"]
        canonical_ids = scratch.store(
            aggregate_by(self._joinable, set_key_columns, other_id="min(doc_id)")
        )
        id_mapping = fully_salted_join(
            self._joinable.select("doc_id", *set_key_columns),
            canonical_ids,
            set_key_columns,
            "doc_id",
        )
        self.copies = id_mapping.filter("doc_id != other_id").select(
            "doc_id", "other_id"
        )
        canonical_sets = self._joinable.join(
            canonical_ids.withColumnRenamed("other_id", "doc_id"),
            ["doc_id", *set_key_columns],
        )
        postings = canonical_sets.selectExpr(
            "* EXCEPT (digest, prefix, shared)",
            "posexplode(prefix) AS (place, shingle)",
        )
        self.postings = scratch.store(
            with_sql_columns(postings, n_left="n_shared - place").drop("place")
        )

    def likeliest_candidates(self) -> DataFrame:
        """Pair each document with its top hubs, ranked by match count and then by their fraction of shared shingles.

        A shingle's hub is the document with the smallest fraction of rarer shingles. A shingle with a long posting
        list also gets a random hub, so a dense cluster is connected even if no document is similar to all the others.
        """
        hub_sql = "struct(n_shared / n_shingles AS usual, doc_id AS other_id)"
        primary_hub_sql = f"max_by({hub_sql}, struct(n_left / n_shingles, {hub_sql}))"
        random_hub_sql = f"IF(count(1) > {_SHORT_POSTING_LIST_SIZE}, max_by({hub_sql}, xxhash64(shingle, doc_id)), NULL)"
        hubs = aggregate_by(
            self.postings,
            ["shingle"],
            hubs=f"array({primary_hub_sql}, {random_hub_sql})",
        )
        postings_with_hubs = fully_salted_join(
            self.postings.select("shingle", "doc_id"), hubs, ["shingle"], "doc_id"
        )
        pairs = postings_with_hubs.selectExpr("doc_id", "inline(hubs)").filter(
            "doc_id != other_id"
        )
        order_by = "count DESC, usual DESC, other_id"
        top_pairs = top_per_group(
            pairs.groupBy(pairs.columns).count(),
            ["doc_id"],
            order_by,
            HUBS_PER_DOCUMENT,
            "rank",
        )
        return top_pairs.selectExpr(
            "greatest(doc_id, other_id) AS doc_id",
            "least(doc_id, other_id) AS other_id",
        ).distinct()

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return all pairs with different `label`s that pass the prefix-count, positional and parity filters.

        Postings with a shingle's most frequent label are only joined with other labels, never with each other.
        """
        shingle_stats = aggregate_by(
            postings.groupBy("shingle", "label").count(),
            ["shingle"],
            n_labels="count(1)",
            main_label="max(struct(count, label)).label",
            pieces=f"ceil(sum(count) / {_POSTINGS_PER_CHUNK})",
        )
        multi_label_postings = self._scratch.store(
            fully_salted_join(
                postings, shingle_stats.filter("n_labels > 1"), ["shingle"], "doc_id"
            )
        )
        probe_side = with_sql_columns(
            multi_label_postings.filter("label != main_label"),
            piece="explode(sequence(0, pieces - 1))",
        )
        index_side = with_sql_columns(
            multi_label_postings, piece="pmod(xxhash64(doc_id), pieces)"
        )

        # The Hamming distance between the parity bitmaps is a lower bound on the size of the symmetric difference.
        hamming_sql = " + ".join(
            f"bit_count(x.parity[{word}] ^ y.parity[{word}])"
            for word in range(_PARITY_WORDS)
        )
        required_matches_sql = "least(x.matches, y.matches)"
        remaining_sql = "least(x.n_left, y.n_left)"
        join_conditions = (
            "x.shingle = y.shingle AND x.piece = y.piece",
            "(y.label = y.main_label OR x.label < y.label)",
            self._suffices(f"{required_matches_sql} - 1 + {remaining_sql}"),
            self._suffices(
                f"least(x.n_shared, y.n_shared, (x.n_shared + y.n_shared - ({hamming_sql})) DIV 2)"
            ),
        )
        matches = probe_side.alias("x").join(
            index_side.alias("y"), F.expr(" AND ".join(join_conditions))
        )
        matches = matches.selectExpr(
            "greatest(x.doc_id, y.doc_id) AS doc_id",
            "least(x.doc_id, y.doc_id) AS other_id",
            f"{required_matches_sql} AS needed",
            f"{self._suffices(remaining_sql)} AS early",
        )
        pairs = aggregate_by(
            matches,
            ["doc_id", "other_id"],
            promising="count(1) >= min(needed) AND bool_or(early)",
        )
        return pairs.filter("promising").drop("promising")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` whose full shingle sets meet the threshold, with their `jaccard` similarity."""
        pairs = self._scratch.store(pairs)
        shingle_sets = self._joinable.selectExpr(
            "doc_id", "struct(n_shingles, shared) AS shingles"
        )
        with_left_set = self._scratch.store(
            fully_salted_join(
                pairs, shingle_sets.toDF("doc_id", "x"), ["doc_id"], "other_id"
            )
        )
        with_both_sets = fully_salted_join(
            with_left_set, shingle_sets.toDF("other_id", "y"), ["other_id"], "doc_id"
        )
        similar_pairs = with_sql_columns(
            with_both_sets, overlap="size(array_intersect(x.shared, y.shared))"
        ).filter(self._suffices("overlap"))
        return similar_pairs.selectExpr(
            "doc_id",
            "other_id",
            "overlap / (x.n_shingles + y.n_shingles - overlap) AS jaccard",
        )

    def _suffices(self, overlap_sql: str) -> str:
        """Build a SQL predicate that checks whether an overlap meets the threshold, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{numerator + denominator}L * ({overlap_sql}) >= {numerator}L * (x.n_shingles + y.n_shingles)"


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Compute each shingle's corpus-wide document frequency, then build a shingle set record for each document."""
    blocks = DocumentBlocks(docs, BLOCK_BYTES // 2)
    n_shards = blocks.count

    def count_shingles(block_id: int, rows: pa.Table) -> pa.Table:
        keys, _, key_indices = _index_block_shingles(rows, shingle_words)
        return encode_packets(
            block_id,
            get_shard_ids(keys, n_shards),
            keys,
            np.bincount(key_indices, minlength=len(keys)),
        )

    def build_block_records(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        keys, row_indices, key_indices = _index_block_shingles(rows, shingle_words)
        _, frequencies = decode_packets(responses, 1)
        return _build_set_records(
            rows["doc_id"],
            row_indices,
            keys[key_indices],
            frequencies[key_indices],
            threshold,
        )

    corpus_counts = scratch.store(
        aggregate_corpus_counts(blocks.map(count_shingles, PACKET_SCHEMA), n_shards)
    )
    return scratch.store(
        blocks.receive(corpus_counts, build_block_records, _SHINGLE_SETS_SCHEMA)
    )


def _index_block_shingles(
    rows: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and its sorted distinct (row index, shingle index) pairs."""
    shingles, counts = map(
        np.concatenate,
        zip(
            *(_hash_shingles(batch["text"], shingle_words) for batch in in_slices(rows))
        ),
    )
    keys, key_indices = np.unique(shingles, return_inverse=True)
    packed_pairs = np.sort(np.repeat(np.arange(len(rows)), counts) << 32 | key_indices)
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return keys, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all shingles, including duplicates, and the shingle count of each text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    # Zero-pad each text so that a short text still yields one full-width shingle.
    padded_offsets = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.int64)
    padded[ranges(padded_offsets[:-1], lengths)] = words.keys
    shingles = padded[:-shingle_words].copy()
    for shift in range(1, shingle_words):
        shingles *= 0x2545F4914F6CDD1D
        shingles += padded[shift : shift - shingle_words]
    return hash_integers(shingles[ranges(padded_offsets[:-1], counts)]), counts


def _build_set_records(
    doc_ids: pa.ChunkedArray,
    row_indices: np.ndarray,
    keys: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Build `_SHINGLE_SETS_SCHEMA` records. Shingles unique to one document sort first and are counted but not stored.

    A document with too few shared shingles to meet the threshold gets an empty prefix and `matches` of 0. So does a
    row with the same id and set as the previous row, since it would only produce duplicate edges.
    """
    sizes = np.bincount(row_indices, minlength=len(doc_ids))
    digests = list_sums(keys, lengths_to_offsets(sizes))
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(row_indices[frequencies > 1], minlength=len(doc_ids))
    differs_from_previous = run_starts(digests) | run_starts(
        doc_ids.fill_null(0).to_numpy()
    )
    n_shared[(n_shared < min_overlaps) | ~differs_from_previous] = 0

    shared_indices = np.flatnonzero((frequencies > 1) & (n_shared > 0)[row_indices])
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], row_indices[shared_indices]))
    ]
    row_indices = row_indices[shared_indices]
    keys = keys[shared_indices]
    offsets = lengths_to_offsets(n_shared)
    required_matches = choose_required_matches(
        frequencies[shared_indices], offsets, min_overlaps
    )
    prefix_lengths = np.where(
        required_matches > 0, n_shared - min_overlaps + required_matches, 0
    )

    parity = np.zeros(len(doc_ids) * _PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        parity,
        row_indices * _PARITY_WORDS + (keys >> 6) % _PARITY_WORDS,
        1 << (keys & 63),
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "digest": digests,
            "n_shared": n_shared,
            "matches": required_matches,
            "prefix": list_array(
                keys[ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "shared": list_array(keys, offsets),
            "parity": list_array(parity, np.arange(len(doc_ids) + 1) * _PARITY_WORDS),
        }
    )


def choose_required_matches(
    frequencies: np.ndarray, offsets: np.ndarray, min_overlaps: np.ndarray
) -> np.ndarray:
    """Return the number of prefix matches to require for each list of ascending `frequencies`, or 0 if it is empty.

    Each prefix shingle matches one posting per other document that contains it. If m matches are required, at most one
    in m postings yields a candidate, whose verification cost is the set size. A prefix is therefore extended while
    its next shingles are rare, and stops before frequent ones.
    """
    sizes = np.diff(offsets)[:, None]
    starts = offsets[:-1, None]
    overlaps = min_overlaps[:, None]
    match_options = np.arange(1, MAX_MATCHES + 1)
    cumulative_postings = lengths_to_offsets(frequencies - 1)
    n_postings = (
        cumulative_postings[
            starts + np.clip(sizes - overlaps + match_options, 0, sizes)
        ]
        - cumulative_postings[starts]
    )
    costs = np.where(
        match_options <= overlaps,
        n_postings * (_MATCH_COST + sizes / match_options),
        np.inf,
    )
    return np.where(sizes[:, 0] > 0, match_options[costs.argmin(axis=1)], 0)
