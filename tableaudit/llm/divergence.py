"""Measure the divergence between the term distributions of a corpus's sources, and find their distinctive terms.

The first pass finds each language's frequent terms, which are sorted, numbered and compiled into minimal transducers.
The second pass streams the texts through these transducers to encode each term as its ordinal, so counts are shuffled
as numbers and ties between terms are broken by ordinal. Shares (relative frequencies) are integer parts per billion,
so all arithmetic is exact.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import (
    in_slices,
    hash_byte_ranges,
    run_starts,
    split_words,
    text_bytes,
)
from tableaudit.llm.transducer import UNKNOWN, Transducer
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import with_row_number, top_per_group
from tableaudit.sources.scratch import Scratch, stored

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Broadcast the transducers up to this total size. Above it, shuffle the terms to the transducer shards instead.
BROADCAST_BYTES = 64 * 2**20

_SCALE = 10**9
_SLICE_BYTES = 4 * 2**20
_ENTRY_BYTES_PER_SHARD = 2**20
# Distances are summed over tiles, each covering two sets of sources and one set of terms of roughly these sizes.
_SOURCES_PER_TILE = 64
_TERMS_PER_TILE = 8192
_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalpha() for byte in range(256)]
)
_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = "lang string, source string, count bigint, ordinal bigint"


class Divergence(NamedTuple):
    """Audit results. Both tables have `lang`, `source`, `item`, `value` and a 1-based `rank` within the source.

    In `distances`, `item` is each other source in the language and `value` is the L1 distance between the two sources'
    shares over the vocabulary. In `terms`, `item` is a term with a higher share in the source than in the language
    overall, and `value` is the difference. Rows are ranked by descending value, then by item in UTF-8 byte order.
    """

    distances: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
) -> Divergence:
    """Compare each language's sources over its vocabulary: the V terms found in at least `min_documents` of its rows.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Texts are never truncated. In a
    source or language with N occurrences of vocabulary terms, a term that occurs c times has the share
    1 + floor(10 ** 9 * (c + `smoothing`) / (N + `smoothing` * V)).

    A null text, language or source is treated as empty. A source with no vocabulary terms is compared like any other,
    and all distances are 0 in a language with an empty vocabulary. Duplicate rows are each counted. Other columns,
    including ids, are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError("The smoothing must be at least 1.")
    docs = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in (*_GROUP_KEYS, "text"))
    )

    def share_expr(count: str, total: str) -> str:
        return f"1 + CAST({count} + {smoothing:d} AS decimal(20)) * {_SCALE} DIV ({total} + {smoothing:d} * n_terms)"

    with Scratch() as scratch:
        vocabulary = Vocabulary(docs, min_documents, scratch)
        counts = scratch.store(
            aggregate_by(
                vocabulary.recount(docs), [*_GROUP_KEYS, "ordinal"], count="sum(count)"
            )
        )
        group_totals = Lookup(
            _compute_group_totals(docs, counts, vocabulary.terms, scratch), _GROUP_KEYS
        )
        shares = with_sql_columns(
            group_totals.join(counts), share=share_expr("count", "total")
        )
        sources = with_sql_columns(
            group_totals.table, unseen=f"IF(n_terms > 0, {share_expr('0', 'total')}, 0)"
        )

        with_lang_counts = shares.join(
            aggregate_by(counts, ["ordinal"], lang_count="sum(count)"), "ordinal"
        )
        overrepresented = with_sql_columns(
            with_lang_counts,
            value=f"share - ({share_expr('lang_count', 'lang_total')})",
        ).filter("value > 0")
        top_ranked = top_per_group(
            overrepresented, _GROUP_KEYS, "value DESC, ordinal", top_terms, "rank"
        )
        terms = top_ranked.join(
            vocabulary.terms.selectExpr("ordinal", "term AS item"), "ordinal"
        )
        results = _compute_distances(shares, sources), terms
        return Divergence(
            *(
                stored(df.select(*_GROUP_KEYS, "item", "value", "rank"))
                for df in results
            )
        )


class Vocabulary:
    """The frequent `terms` (lang, term, ordinal) and the transducers that map each term to its ordinal.

    An entry is a language and a term separated by a zero byte. Entries are numbered in lexicographic order and
    hash-partitioned into shards of bounded size, each compiled by a single task.
    """

    def __init__(self, docs: DataFrame, min_documents: int, scratch: Scratch) -> None:
        partial_counts = _map_slices(
            docs.drop("source"),
            _count_term_documents,
            "lang string, term string, count bigint",
        )
        doc_frequencies = aggregate_by(
            partial_counts, ["lang", "term"], count="sum(count)"
        )
        frequent_terms = scratch.store(
            doc_frequencies.filter(f"count >= {min_documents:d}").drop("count")
        )
        entries = with_sql_columns(
            frequent_terms, entry="binary(concat(lang, char(0), term))"
        )
        total_bytes = (
            aggregate_by(entries, size="sum(octet_length(entry))").first().size or 1
        )
        entries = with_sql_columns(
            with_row_number(entries, ["entry"], "ordinal"), ordinal="ordinal - 1"
        )
        self.terms = entries.drop("entry")
        self._shards = math.ceil(total_bytes / _ENTRY_BYTES_PER_SHARD)
        by_shard = self._by_shard(entries.select("entry", "ordinal"), "shard")
        self._transducers = scratch.store(
            by_shard.applyInArrow(_build_shard_transducer, "shard bigint, state binary")
        )

    def recount(self, docs: DataFrame) -> DataFrame:
        """Return partial counts of the vocabulary terms in `docs` by language, source and ordinal."""
        total_bytes = (
            aggregate_by(self._transducers, size="sum(octet_length(state))")
            .first()
            .size
            or 0
        )
        return (
            self._recount_in_place(docs)
            if total_bytes <= BROADCAST_BYTES
            else self._recount_at_shards(docs)
        )

    def _recount_in_place(self, docs: DataFrame) -> DataFrame:
        n_shards = self._shards
        broadcast_states = docs.sparkSession.sparkContext.broadcast(
            dict(self._transducers.collect())
        )

        def count_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
            counts = _count_entries(rows)
            entries = counts["entry"].dictionary_encode()
            shard_ids = _get_shard_ids(entries.dictionary, n_shards)
            ordinals = np.full(len(entries.dictionary), UNKNOWN)
            for shard, state in broadcast_states.value.items():
                in_shard = shard_ids == shard
                ordinals[in_shard] = Transducer.from_bytes(state).ordinals(
                    entries.dictionary.filter(in_shard)
                )
            return _known(counts, ordinals[entries.indices.to_numpy()])

        return _map_slices(docs, count_batch, _COUNTS_SCHEMA)

    def _recount_at_shards(self, docs: DataFrame) -> DataFrame:
        """Shuffle entries to their shards. Most are rare and out of vocabulary, so salt the shards to spread the load."""

        def encode_entries(counts: pa.Table, transducers: pa.Table) -> pa.Table:
            transducer = Transducer.from_bytes(
                b"".join(transducers["state"].to_pylist())
            )
            return _known(counts, transducer.ordinals(counts["entry"]))

        counts = _map_slices(
            docs,
            _count_entries,
            "lang string, source string, count bigint, entry binary",
        )
        counts = stored(
            aggregate_by(counts, [*_GROUP_KEYS, "entry"], count="sum(count)")
        )
        total_bytes = (
            aggregate_by(counts, size="sum(octet_length(entry))").first().size or 1
        )
        n_salts = math.ceil(total_bytes / self._shards / _SLICE_BYTES)
        salted = with_sql_columns(
            counts, salt=f"int(pmod(xxhash64(source, entry), {n_salts}))"
        )
        replicated = with_sql_columns(
            self._transducers, salt=f"explode(sequence(0, {n_salts - 1}))"
        ).groupBy("shard", "salt")
        return (
            self._by_shard(salted, "shard", "salt")
            .cogroup(replicated)
            .applyInArrow(encode_entries, _COUNTS_SCHEMA)
        )

    def _by_shard(self, rows: DataFrame, *keys: str):
        n_shards = self._shards

        def add_shard_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "shard", pa.array(_get_shard_ids(batch["entry"], n_shards))
                )
                for batch in batches
            )

        return rows.mapInArrow(
            add_shard_ids, f"{rows.schema.toNullable().toDDL()}, shard bigint"
        ).groupBy(*keys)


def _compute_group_totals(
    docs: DataFrame, counts: DataFrame, terms: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return every source with its `total` term count and its language's `lang_total`, `n_sources` and `n_terms`."""
    zero_filled = docs.selectExpr(*_GROUP_KEYS, "0L AS count").union(
        counts.select(*_GROUP_KEYS, "count")
    )
    source_totals = scratch.store(
        aggregate_by(zero_filled, _GROUP_KEYS, total="sum(count)")
    )
    lang_totals = aggregate_by(
        source_totals.unionByName(terms, allowMissingColumns=True),
        ["lang"],
        lang_total="sum(total)",
        n_sources="count(source)",
        n_terms="count(ordinal)",
    )
    return Lookup(lang_totals, ["lang"]).join(source_totals)


def _compute_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute and rank the pairwise L1 distances between sources.

    To avoid a self-join on terms, each task builds a matrix for its tile and returns one partial sum per source pair.
    """
    n_buckets = f"ceil(n_sources / {_SOURCES_PER_TILE})"
    n_blocks = f"greatest(ceil(n_terms / {_TERMS_PER_TILE}), 1)"

    def group_by_tile(rows: DataFrame, block_expr: str, *columns: str):
        rows = with_sql_columns(
            with_sql_columns(rows, block=block_expr),
            side=f"pmod(xxhash64(source), {n_buckets})",
        )
        rows = with_sql_columns(rows, other=f"explode(sequence(0, {n_buckets} - 1))")
        keys = (
            "lang",
            "block",
            "least(side, other) AS low",
            "greatest(side, other) AS high",
        )
        return rows.selectExpr(*keys, "source", *columns).groupBy(
            "lang", "block", "low", "high"
        )

    tiles = group_by_tile(
        shares, f"pmod(ordinal, {n_blocks})", "ordinal", "share"
    ).cogroup(
        group_by_tile(
            stored(sources),
            f"explode(sequence(0, {n_blocks} - 1))",
            "side",
            "unseen",
            "n_terms",
        )
    )
    partial_sums = tiles.applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value bigint"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    )
    return with_sql_columns(
        aggregate_by(partial_sums, [*_GROUP_KEYS, "item"], value="sum(value)"),
        rank=rank_expr,
    )


def _compute_tile_distances(
    tile: tuple, shares: pa.Table, sources: pa.Table
) -> pa.Table:
    """Compute one tile's partial distance for each source pair.

    Block 0 adds a baseline that treats every term as unseen in both sources. Each block corrects it for its own terms.
    """
    lang, block, low, high = (key.as_py() for key in tile)
    names = sources["source"].combine_chunks()
    buckets = sources["side"].to_numpy()
    unseen = sources["unseen"].to_numpy()
    terms, columns = np.unique(shares["ordinal"].to_numpy(), return_inverse=True)
    matrix = np.repeat(unseen[:, None], len(terms), axis=1)
    matrix[pc.index_in(shares["source"], names).to_numpy(), columns] = shares[
        "share"
    ].to_numpy()
    unseen_weight = (sources["n_terms"][0].as_py() if block == 0 else 0) - len(terms)
    distances = np.array(
        [np.abs(matrix - row).sum(axis=1) for row in matrix]
    ) + unseen_weight * np.abs(unseen - unseen[:, None])
    left, right = np.nonzero(
        ~np.eye(len(names), dtype=bool) if low == high else buckets != buckets[:, None]
    )
    return pa.table(
        {
            "lang": pa.repeat(lang, len(left)),
            "source": names.take(left),
            "item": names.take(right),
            "value": distances[left, right],
        }
    )


def _map_slices(
    docs: DataFrame, count_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            count_fn,
            chain.from_iterable(in_slices(batch, _SLICE_BYTES) for batch in batches),
        )

    return docs.mapInArrow(map_batches, schema)


def _count_terms(
    rows: pa.RecordBatch, group_keys: list[str], once_per_row: bool
) -> pa.RecordBatch:
    """Count terms per group, returning the `group_keys` columns, `term` and `count`."""
    words = split_words(pc.ascii_lower(rows["text"]), _IS_SEPARATOR.take)
    terms = words.strings.dictionary_encode()
    occurrences = (
        np.repeat(np.arange(len(rows)), np.diff(words.offsets)) << 32
        | terms.indices.to_numpy()
    )
    if once_per_row:
        occurrences.sort()
        occurrences = occurrences[run_starts(occurrences)]
    codes = np.column_stack(
        [rows[name].dictionary_encode().indices for name in group_keys]
    )
    _, first_rows, group_ids = np.unique(
        codes, axis=0, return_index=True, return_inverse=True
    )
    packed_keys, counts = np.unique(
        first_rows[group_ids][occurrences >> 32] << 32 | occurrences & 0xFFFFFFFF,
        return_counts=True,
    )
    columns = {name: rows[name].take(packed_keys >> 32) for name in group_keys}
    return pa.record_batch(
        {
            **columns,
            "term": terms.dictionary.take(packed_keys & 0xFFFFFFFF),
            "count": counts,
        }
    )


def _count_term_documents(rows: pa.RecordBatch) -> pa.RecordBatch:
    return _count_terms(rows, ["lang"], once_per_row=True)


def _count_entries(rows: pa.RecordBatch) -> pa.RecordBatch:
    counts = _count_terms(rows, _GROUP_KEYS, once_per_row=False)
    entries = pc.binary_join_element_wise(
        counts["lang"].cast(pa.string()), counts["term"], "\0"
    ).cast(pa.binary())
    return counts.drop_columns("term").append_column("entry", entries)


def _known[T: (pa.Table, pa.RecordBatch)](counts: T, ordinals: np.ndarray) -> T:
    columns = {name: counts[name] for name in (*_GROUP_KEYS, "count")}
    return (
        type(counts)
        .from_pydict({**columns, "ordinal": ordinals})
        .filter(ordinals != UNKNOWN)
    )


def _get_shard_ids(entries: pa.Array, n_shards: int) -> np.ndarray:
    data, offsets = text_bytes(entries)
    return hash_byte_ranges(data, offsets[:-1], offsets[1:]) % n_shards


def _build_shard_transducer(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("ordinal")
    transducer = Transducer.build(
        zip(entries["entry"].to_pylist(), entries["ordinal"].to_pylist())
    )
    return pa.table({"shard": entries["shard"][:1], "state": [transducer.to_bytes()]})
