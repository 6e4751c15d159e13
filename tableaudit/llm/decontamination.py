"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words contains several shorter n-grams, and their minimum hash is the window's fingerprint. Adjacent
windows usually select the same n-gram, so a text has far fewer fingerprints than words, while identical windows always
share a fingerprint. Documents and benchmark items are joined on fingerprint. Each hit is then expanded to the windows
that selected it, which are compared word for word. No shared window is missed, and fingerprint collisions cannot
cause false matches.

Both joins are many-to-one, so a phrase shared by thousands of items and documents never causes a join explosion.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableaudit.llm.arrays import (
    TokenizedTexts,
    in_slices,
    lengths_to_offsets,
    ranges,
    run_starts,
    hash_integers,
    split_words,
)
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.sources.scratch import Scratch, stored

WINDOW_WORDS = 10
GRAM_WORDS = 6
# Maximum number of 8-byte cells in the Bloom filter that prunes non-matching fingerprints before the join.
FILTER_CELLS = 2**21

_HITS_PER_BATCH = 20_000
_WINDOWS_PER_HIT = 32
_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
# A row is either a text, or one of its fingerprints with the `words` of the windows from `start` that selected it.
_WINNOWED_SCHEMA = "row bigint, id {}, n_words bigint, fingerprint bigint, width int, start bigint, words array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, maximal matched `spans` of word positions and `item_ids` per row of `docs`.

    `benchmark` must have `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. Texts are never truncated. A window is `window_words` consecutive words of an item, or the whole
    item if it is shorter. A word counts as a hit if it falls within an occurrence of a window. `item_ids` lists the
    distinct ids of all items with a matching window as sorted strings, so tied items are all included. `gram_words`
    only affects performance.

    Null, empty and blank texts have no words and match nothing. An item with a null id produces hits but isn't listed.
    Document ids may be null, and each duplicate row gets its own result. Other columns are ignored. Empty `docs`
    returns no rows, and an empty benchmark reports every document as clean.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams must have at least one word.")
    with Scratch() as scratch:
        items = benchmark.selectExpr("string(item_id) AS id", "text")
        items = scratch.store(
            _winnow_texts(items, gram_words, window_words).where(
                "fingerprint IS NOT NULL"
            )
        )
        fingerprints = items.select("fingerprint", "width").distinct()
        lookup = Lookup(fingerprints, fingerprints.columns, widths="collect_set(width)")
        windows, item_sets = _index_windows(items, scratch)

        texts = docs.selectExpr("bigint(doc_id) AS id", "text")
        winnowed = _winnow_texts(
            texts,
            gram_words,
            sorted(lookup.measured["widths"]),
            _build_bloom_filter(lookup),
        )
        doc_rows, candidates = scratch.split(winnowed, "fingerprint IS NULL")
        hits = lookup.join(candidates.drop("id", "n_words"), "left_semi")
        matches = scratch.store(
            windows.join(_explode_windows(hits)).select(
                "row", "start", "end", "holders"
            )
        )

        matched_items = item_sets.join(matches.select("row", "holders").distinct())
        item_ids = aggregate_by(
            matched_items, ["row"], item_ids="sort_array(collect_set(id))"
        )
        result = doc_rows.select("row", "id", "n_words").join(
            _merge_spans(matches).join(item_ids, "row"), "row", "left"
        )
        return stored(
            result.selectExpr(
                "id AS doc_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(spans, array()) AS spans",
                "coalesce(item_ids, array()) AS item_ids",
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop all rows for each `doc_id`, including null, that has a text with over `max_share` of its words matched."""
    contaminated = find_contamination(docs, benchmark, window_words).where(
        f"n_hit > {max_share:f}D * n_words"
    )
    return Lookup(contaminated.select("doc_id").distinct(), ["doc_id"]).join(
        docs, "left_anti", null_safe=True
    )


def winnow(
    keys: np.ndarray, offsets: np.ndarray, width: int, gram_words: int
) -> tuple[np.ndarray, ...]:
    """Return the fingerprint, first window and window count of each run of `width`-word windows that share one."""
    gram_words = min(gram_words, width)
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    if not len(starts):
        return starts, starts, starts
    ngrams = np.zeros(len(keys) - gram_words + 1, np.int64)
    for shift in range(gram_words):
        ngrams *= 0x2545F4914F6CDD1D
        ngrams += keys[shift : shift + len(ngrams)]
    min_hashes = hash_integers(ngrams)
    covered = gram_words
    while covered < width:
        step = min(covered - gram_words + 1, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    fingerprints = min_hashes[starts]
    is_run_start = run_starts(fingerprints) | run_starts(
        np.repeat(offsets[:-1], np.diff(offsets))[starts]
    )
    # In repetitive text one hash can stay the minimum indefinitely. Split long runs to bound the size of each hit.
    positions = np.arange(len(starts))
    run_offsets = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_run_start)) % _WINDOWS_PER_HIT
        == 0
    )
    return (
        fingerprints[run_offsets],
        starts[run_offsets],
        np.diff(run_offsets, append=len(starts)),
    )


def _winnow_texts(
    texts: DataFrame,
    gram_words: int,
    widths: int | list[int],
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Winnow `texts` into `_WINNOWED_SCHEMA` rows. Materialize the result immediately to keep `row` stable.

    If `widths` is a list, each text is winnowed at every width. A single width is capped at each text's word count.
    """

    def iter_fingerprints(
        batch: pa.RecordBatch, words: TokenizedTexts
    ) -> Iterator[dict]:
        keys = words.keys
        word_counts = np.diff(words.offsets)
        strings = words.strings
        text_widths = (
            None if isinstance(widths, list) else np.minimum(word_counts, widths)
        )
        for width in (
            widths
            if text_widths is None
            else np.unique(text_widths[text_widths > 0]).tolist()
        ):
            fingerprints, starts, counts = winnow(
                keys, words.offsets, width, gram_words
            )
            mask = (
                prefilter(fingerprints)
                if prefilter
                else np.repeat(text_widths == width, word_counts)[starts]
            )
            selected = np.flatnonzero(mask)
            for chunk in np.split(
                selected, range(_HITS_PER_BATCH, len(selected), _HITS_PER_BATCH)
            ):
                row_indices = np.searchsorted(words.offsets, starts[chunk], "right") - 1
                lengths = counts[chunk] + width - 1
                hit_words = strings.take(ranges(starts[chunk], lengths))
                yield {
                    "row": batch["row"].take(row_indices),
                    "id": batch["id"].take(row_indices),
                    "fingerprint": fingerprints[chunk],
                    "width": np.full(len(chunk), width, np.int32),
                    "start": starts[chunk] - words.offsets[row_indices],
                    "words": pa.ListArray.from_arrays(
                        pa.array(lengths_to_offsets(lengths), pa.int32()), hit_words
                    ),
                }

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(in_slices, batches)):
            words = split_words(pc.ascii_lower(batch["text"]), _IS_SEPARATOR.take)
            text_columns = {
                "row": batch["row"],
                "id": batch["id"],
                "n_words": np.diff(words.offsets),
            }
            for columns in chain([text_columns], iter_fingerprints(batch, words)):
                nulls = {
                    field.name: pa.nulls(len(columns["row"]), field.type)
                    for field in arrow_schema
                }
                yield pa.record_batch(nulls | columns, schema=arrow_schema)

    schema = StructType.fromDDL(
        _WINNOWED_SCHEMA.format(texts.schema["id"].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)
    return with_sql_columns(
        texts, row="monotonically_increasing_id()", text="coalesce(text, '')"
    ).mapInArrow(winnow_batches, schema)


def _explode_windows(hits: DataFrame) -> DataFrame:
    """Explode each hit into one row per window, with its `start`, `end` and space-joined words as `window`."""
    exploded = with_sql_columns(hits, shift="explode(sequence(0, size(words) - width))")
    window_text = "array_join(slice(words, shift + 1, width), ' ')"
    return with_sql_columns(
        exploded, start="start + shift", end="start + shift + width", window=window_text
    ).drop("words", "shift")


def _index_windows(items: DataFrame, scratch: Scratch) -> tuple[Lookup, Lookup]:
    """Build lookups from each distinct window to a hash of its item set (`holders`), and from that hash to item ids.

    Windows of the same passage share an item set, so a document looks up the ids once instead of once per window.
    """
    window_items = scratch.store(
        _explode_windows(items).select("window", "id").distinct()
    )
    hash_exprs = (f"bit_xor(xxhash64({seed}, id))" for seed in range(2))
    windows = Lookup(
        aggregate_by(
            window_items, ["window"], holders=f"concat_ws(' ', {', '.join(hash_exprs)})"
        ),
        ["window"],
    )
    return windows, Lookup(
        windows.join(window_items).select("holders", "id").distinct(), ["holders"]
    )


def _build_bloom_filter(lookup: Lookup) -> Callable[[np.ndarray], np.ndarray]:
    """Build a blocked Bloom filter of the benchmark fingerprints. Saturation only sends more candidates to the join."""
    n_cells = min(2 ** (lookup.row_count.bit_length() + 1), FILTER_CELLS)
    shifts = (32, 38, 44, 50)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))" for shift in shifts
    )
    bucketed = with_sql_columns(lookup.table, cell=f"fingerprint & {n_cells - 1}")
    cells = np.zeros(n_cells, np.int64)
    cell_bits = aggregate_by(bucketed, ["cell"], bits=f"bit_or({mask})").toArrow()
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    broadcast_cells = lookup.table.sparkSession.sparkContext.broadcast(cells)

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        bits = broadcast_cells.value.take(fingerprints & (n_cells - 1))
        return (
            np.bitwise_and.reduce(
                [bits >> (fingerprints >> shift & 63) for shift in shifts]
            )
            & 1
            == 1
        )

    return might_contain


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matched windows into `spans` per `row`, and count their words as `n_hit`."""
    window_spec = "PARTITION BY row ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = with_sql_columns(
        with_sql_columns(matches, opens=f"start > {prev_max_end}"),
        span=f"count_if(opens) OVER ({window_spec})",
    )
    spans = aggregate_by(numbered, ["row", "span"], start="min(start)", end="max(end)")
    return aggregate_by(
        spans,
        ["row"],
        n_hit="sum(end - start)",
        spans="sort_array(collect_list(struct(start, end)))",
    )
