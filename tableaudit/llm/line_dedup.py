"""Incremental, reversible line deduplication using sharded cuckoo filters backed by exact reference counts."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.sql import let, literal
from tableaudit.llm.blocks import repartition_and_group
from tableaudit.llm.cuckoo import CAPACITY, CuckooFilter
from tableaudit.llm.rows import (
    ID_BIT,
    ID_WORD,
    WHITE_SPACE,
    wrap_doc_struct,
    unwrap_doc_struct,
)
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import first_per_group
from tableaudit.session import materialize
from tableaudit.sources.scratch import Scratch, stored, temporary_results

MIN_LENGTH = 10
MIN_DOCUMENTS = 2
# Filters up to this total size (about 30 million shared lines) are broadcast and probed map-side.
BROADCAST_BYTES = 64 * 2**20

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint, is_held boolean",
    "counts": "key binary, n_documents bigint, owner bigint",
    "filters": "shard int, state binary",
}
_SETTINGS = ("shards", "min_length", "min_documents")
# Filter capacity reserved per document. Only affects initial sizing.
_SHARED_LINES_PER_DOCUMENT = 1
_ROW_KEY = ["doc_id", "text_hash"]
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of which documents contain which lines. Updates return a new index; the old one stays usable.

    Texts are split on line feeds. A line's key is a 128-bit digest of the trimmed, ASCII-lowercased line; lines
    shorter than `min_length` code points after trimming are not indexed. `references` lists each document's keys, and
    `counts` stores each key's document count and owner (the smallest document id). `filters` contain the keys shared
    by at least `min_documents` documents, so other lines can skip the exact lookup.

    The three tables are stored in `logs` as append-only changelogs, where the latest `version` of a row is current.
    An update reads only its own texts and scans the narrow logs for the affected rows. It writes only those rows and
    the modified filters.
    """

    logs: Mapping[str, DataFrame]
    shards: int
    min_length: int = MIN_LENGTH
    min_documents: int = MIN_DOCUMENTS
    version: int = 0

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        expected_documents: int,
        min_length: int = MIN_LENGTH,
        min_documents: int = MIN_DOCUMENTS,
    ) -> Self:
        """Create an empty index sharded for `expected_documents`. Exceeding that affects speed, not correctness."""
        if min_documents < 2:
            raise ValueError("A line must be in at least two documents to be shared.")
        n_shards = math.ceil(expected_documents * _SHARED_LINES_PER_DOCUMENT / CAPACITY)
        logs = {
            name: with_sql_columns(
                create_local_dataframe(spark, [], schema), version="0"
            )
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(
            logs,
            max(n_shards, spark.sparkContext.defaultParallelism),
            min_length,
            min_documents,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        tables = {
            name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        logs = {
            name: with_sql_columns(table, version="0") for name, table in tables.items()
        }
        return cls(logs, **spark.read.parquet(f"{folder}/settings").first().asDict())

    def save(self, folder: str) -> None:
        """Write a snapshot to a new `folder`. Settings are written last, so a partial snapshot can't be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name)().write.parquet(f"{folder}/{name}")
        settings = (F.lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        self.logs["counts"].sparkSession.range(1).select(*settings).write.parquet(
            f"{folder}/settings"
        )

    def references(self, lookup: Lookup | None = None) -> DataFrame:
        return self._current("references", ["key", "doc_id"], lookup).filter("is_held")

    def counts(self, lookup: Lookup | None = None) -> DataFrame:
        return self._current("counts", ["key"], lookup).filter("n_documents > 0")

    def filters(self, lookup: Lookup | None = None) -> DataFrame:
        return self._current("filters", ["shard"], lookup)

    def insert(self, docs: DataFrame) -> Self:
        """Return a new index with the lines of `docs` added. Inserts are idempotent and skip rows with a null id."""
        return self._with_lines(self._keyed_lines(docs), docs)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Return a new index as if these `doc_id`s had never been inserted. Their texts aren't required.

        Ownership of their lines passes to the smallest remaining id, whose copy `deduplicate` then keeps.
        """
        deleted_ids = _build_id_lookup(doc_ids)
        tombstones = stored(
            with_sql_columns(self.references(deleted_ids), is_held="false")
        )
        affected_references = deleted_ids.join(
            self.references(_build_key_lookup(tombstones)), "left", flag="gone"
        )
        counts = aggregate_by(
            affected_references,
            ["key"],
            n_documents="count(1) - count(gone)",
            owner="min(doc_id) FILTER (WHERE gone IS NULL)",
            n_before="count(1)",
        )
        return self._updated(tombstones, counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove shared lines owned by another document from `text`, preserving all rows and columns of `docs`.

        Adds `n_lines` (before removal) and `n_dropped`, overwriting columns with those names. A null or empty text
        counts as one empty line. The owner keeps every occurrence of a line. Rows with the same id count as one
        document, so duplicate rows don't make a line shared, and a row with a null id never owns a line. Empty input
        returns no rows.
        """
        return self._without_shared(self._keyed_lines(docs), docs)

    def admit(self, docs: DataFrame) -> tuple[Self, DataFrame]:
        """`insert` the documents and `deduplicate` them against the new index, hashing their lines only once."""
        with Scratch() as scratch:
            lines = scratch.store(self._keyed_lines(docs))
            index = self._with_lines(lines, docs)
            return index, index._without_shared(lines, docs)

    def _with_lines(self, lines: DataFrame, docs: DataFrame) -> Self:
        new_references = (
            lines.filter("doc_id IS NOT NULL")
            .selectExpr("key", "doc_id", "true AS is_held")
            .distinct()
        )
        is_initial_load = self.logs["counts"].isEmpty()
        new_references = stored(
            new_references
            if is_initial_load
            else new_references.join(
                self.references(_build_id_lookup(docs)),
                new_references.columns,
                "left_anti",
            )
        )
        counts = new_references.selectExpr(
            "key", "1L AS n_documents", "doc_id AS owner", "0L AS n_before"
        )
        if not is_initial_load:
            counts = counts.unionByName(
                with_sql_columns(
                    self.counts(_build_key_lookup(new_references)),
                    n_before="n_documents",
                )
            )
        merged_counts = aggregate_by(
            counts,
            ["key"],
            n_documents="sum(n_documents)",
            owner="min(owner)",
            n_before="sum(n_before)",
        )
        return self._updated(new_references, merged_counts)

    def _without_shared(self, lines: DataFrame, docs: DataFrame) -> DataFrame:
        with Scratch() as scratch:
            candidate_lines = scratch.store(self._probe(lines).distinct())
            shared_keys = self.counts(_build_key_lookup(candidate_lines)).filter(
                f"n_documents >= {self.min_documents:d}"
            )
            duplicate_lines = (
                Lookup(shared_keys.select("key", "owner"), ["key"])
                .join(candidate_lines)
                .filter("NOT doc_id <=> owner")
            )
            dropped_lines = Lookup(
                aggregate_by(duplicate_lines, _ROW_KEY, dropped="collect_set(line_no)"),
                _ROW_KEY,
            )
        remaining_text_sql = let(
            "array_join(transform(array_except(sequence(0, size(old) - 1), dropped), line_no -> old[line_no]), '\\n')",
            old="lines",
        )
        return unwrap_doc_struct(
            with_sql_columns(
                _with_dropped_lines(docs, dropped_lines),
                lines="split(coalesce(doc.text, ''), '\\n')",
            ),
            text=f"IF(dropped IS NULL, coalesce(doc.text, ''), {remaining_text_sql})",
            n_lines="bigint(size(lines))",
            n_dropped="bigint(coalesce(array_size(dropped), 0))",
        )

    def _current(
        self, table_name: str, key_columns: list[str], lookup: Lookup | None
    ) -> DataFrame:
        log = (
            lookup.join(self.logs[table_name], "left_semi")
            if lookup
            else self.logs[table_name]
        )
        return first_per_group(log, key_columns, "version DESC").drop("version")

    def _keyed_lines(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `line_no` and `key` per line. The hash distinguishes texts with the same id."""
        trimmed_lines_sql = f"transform(split(text, '\\n'), line -> btrim(line, {literal(WHITE_SPACE)}))"
        lines = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
        ).selectExpr(
            "doc_id", "text_hash", f"posexplode({trimmed_lines_sql}) AS (line_no, line)"
        )
        # `lower` is much faster, but would also lowercase non-ASCII letters.
        ascii_lower_sql = f"translate(line, '{_CAPITALS}', '{_CAPITALS.lower()}')"
        key_sql = f"unhex(md5(IF(length(line) = octet_length(line), lower(line), {ascii_lower_sql})))"
        return with_sql_columns(
            lines.filter(f"length(line) >= {self.min_length:d}"), key=key_sql
        ).drop("line")

    def _updated(self, references: DataFrame, counts: DataFrame) -> Self:
        """Append changed rows to the logs, and update filters for keys that crossed `min_documents` since `n_before`."""
        counts = stored(counts)
        min_documents_sql = f"{self.min_documents:d}"
        version = self.version + 1
        transitions = counts.selectExpr(
            "key",
            f"n_documents >= {min_documents_sql} AS shared",
            f"n_before >= {min_documents_sql} AS was_shared",
        )
        transitions = self._placed(transitions.filter("shared != was_shared"))
        affected_filters = self.filters(
            Lookup(transitions.select("shard").distinct(), ["shard"])
        )
        filters = stored(
            self._beside(transitions, affected_filters).applyInArrow(
                _update_shard_filter, _TABLE_SCHEMAS["filters"]
            )
        )
        changes = dict(
            zip(_TABLE_SCHEMAS, (references, counts.drop("n_before"), filters))
        )
        logs = {
            name: log.unionByName(with_sql_columns(changes[name], version=str(version)))
            for name, log in self.logs.items()
        }
        return replace(self, logs=logs, version=version)

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the `lines` that may be shared. If the filters are too large to broadcast, shuffle keys by shard."""
        filters = materialize(self.filters())
        if (
            aggregate_by(filters, size="sum(octet_length(state))").first().size or 0
        ) > BROADCAST_BYTES:
            lines = stored(lines)
            cogrouped = self._beside(
                self._placed(lines.select("key").distinct()), filters
            )
            return Lookup(
                cogrouped.applyInArrow(_probe_shard_filter, "key binary"), ["key"]
            ).join(lines, "left_semi")
        broadcast_states = lines.sparkSession.sparkContext.broadcast(
            dict(filters.collect())
        )

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters_by_shard = {
                shard: CuckooFilter(state)
                for shard, state in broadcast_states.value.items()
            }
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                hashes = batch["hash"].to_numpy()
                is_candidate = np.zeros(len(batch), bool)
                for shard, cuckoo_filter in filters_by_shard.items():
                    row_indices = np.flatnonzero(shard_ids == shard)
                    is_candidate[row_indices] = cuckoo_filter.contains(
                        hashes[row_indices]
                    )
                yield batch.filter(is_candidate).drop_columns(["shard", "hash"])

        return self._placed(lines).mapInArrow(probe_batches, lines.schema)

    def _placed(self, keys: DataFrame) -> DataFrame:
        return with_sql_columns(
            keys, shard=f"int(pmod(hash(key), {self.shards:d}))", hash="xxhash64(key)"
        )

    def _beside(self, keys: DataFrame, filters: DataFrame):
        return repartition_and_group(keys, "shard", self.shards).cogroup(
            repartition_and_group(filters, "shard", self.shards)
        )


def deduplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Index the full texts of `docs` and deduplicate lines across them. See `LineIndex.deduplicate`."""
    with temporary_results():
        return LineIndex.empty(
            docs.sparkSession, docs.count(), min_length, min_documents
        ).admit(docs)[1]


def _with_dropped_lines(docs: DataFrame, dropped_lines: Lookup) -> DataFrame:
    """Join each `doc` to its `dropped` line numbers.

    If the lookup is too large to broadcast but a bitmap of its ids fits, only the affected documents are shuffled.
    """
    wrapped_docs = wrap_doc_struct(
        docs, doc_id="bigint(doc_id)", text_hash="xxhash64(text)"
    )
    if dropped_lines.fits_broadcast:
        return dropped_lines.join(wrapped_docs, "left", null_safe=True)
    id_bitmap = Lookup(
        aggregate_by(
            with_sql_columns(dropped_lines.table, id_word=ID_WORD),
            ["id_word"],
            ids=f"bit_or({ID_BIT})",
        ),
        ["id_word"],
    )
    if not id_bitmap.fits_broadcast:
        return dropped_lines.join(wrapped_docs, "left", null_safe=True)
    wrapped_docs = id_bitmap.join(
        with_sql_columns(wrapped_docs, id_word=ID_WORD), "left"
    )
    needs_join_sql = f"doc_id IS NULL OR nvl(ids & {ID_BIT}, 0) != 0"
    joined = dropped_lines.join(
        wrapped_docs.filter(needs_join_sql), "left", null_safe=True
    )
    return joined.unionByName(
        wrapped_docs.filter(f"NOT ({needs_join_sql})"), allowMissingColumns=True
    )


def _build_id_lookup(docs: DataFrame) -> Lookup:
    return Lookup(docs.selectExpr("bigint(doc_id) AS doc_id").distinct(), ["doc_id"])


def _build_key_lookup(lines: DataFrame) -> Lookup:
    return Lookup(lines.select("key").distinct(), ["key"])


def _update_shard_filter(
    shard: tuple, changes: pa.Table, filters: pa.Table
) -> pa.Table:
    cuckoo_filter = CuckooFilter(*filters["state"].to_pylist())
    hashes = changes["hash"].to_numpy()
    is_shared = changes["shared"].to_numpy()
    cuckoo_filter.delete(np.sort(hashes[~is_shared]))
    cuckoo_filter.insert(np.sort(hashes[is_shared]))
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int32()),
            "state": [bytes(cuckoo_filter)],
        }
    )


def _probe_shard_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter(*filters["state"].to_pylist())
    return keys.select(["key"]).filter(cuckoo_filter.contains(keys["hash"].to_numpy()))
