"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableaudit.functions.sql import let, literal, quote, record
from tableaudit.llm.rows import wrap_doc_struct, find_duplicate_ids, unwrap_doc_struct
from tableaudit.operators.frames import (
    with_sql_columns,
    row_hash_sql,
    aggregate_by,
    unique_column_name,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import with_row_number
from tableaudit.session import materialize_measuring

# Larger means are sampled as a sum of Poisson variables, which is also Poisson, so exp(-mean) never underflows.
_MAX_POISSON_MEAN = 16
# At that mean, the tail probability beyond this many terms is far below the resolution of a uniform double.
_POISSON_TERMS = 72
_COPIES_PER_RUN = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source`, its `size`, and the sampling `rate` (mean copies per document) to reach its target share.

    A document's size is its UTF-8 byte length plus one for the end marker, and the mix is `epochs` times the input
    size. Shares are proportional to `weights`, normalized over the sources present; unlisted sources get zero weight.
    Without `weights`, shares are proportional to size ** `exponent`, which downweights large sources. A null source
    is treated like any other.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    if weights is None:
        weight_sql = f"pow(size, {literal(float(exponent))})"
    else:
        weight_cases = (
            f"IF(source <=> {literal(source)}, {literal(float(value))}, NULL)"
            for source, value in weights.items()
        )
        weight_sql = f"coalesce({', '.join([*weight_cases, '0D'])})"
    source_stats = with_sql_columns(
        aggregate_by(docs, ["source"], size="sum(coalesce(octet_length(text), 0) + 1)"),
        weight=weight_sql,
    )
    source_stats, totals = materialize_measuring(
        source_stats, size="sum(size)", weight="sum(weight)"
    )
    bytes_per_weight = (
        epochs * totals["size"] / totals["weight"] if totals["weight"] else 0.0
    )
    return source_stats.selectExpr(
        "source", "size", f"weight * {literal(bytes_per_weight)} / size AS rate"
    )


def poisson_draw(mean_sql: str, key_sql: str) -> str:
    """Build SQL that samples a Poisson count with mean `mean_sql`, seeded by `key_sql` so retries are deterministic."""
    probability_sql = "state.probability * part_mean / k"
    next_state = record(
        probability=probability_sql,
        cumulative=f"state.cumulative + {probability_sql}",
        drawn="state.drawn + int(state.cumulative <= uniform)",
    )
    initial_state = record(
        probability="exp(-part_mean)", cumulative="exp(-part_mean)", drawn="0"
    )
    inverse_cdf_sql = let(
        f"aggregate(sequence(1, {_POISSON_TERMS}), {initial_state}, (state, k) -> {next_state}).drawn",
        uniform=f"shiftrightunsigned(xxhash64({key_sql}, part), 16) / {2**48}D",
    )
    return let(
        f"aggregate(sequence(1, parts), 0, (total, part) -> total + {inverse_cdf_sql})",
        parts=f"greatest(int(ceil({mean_sql} / {_MAX_POISSON_MEAN})), 1)",
        part_mean=f"{mean_sql} / parts",
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    copy: str = "copy",
    shuffle_key: str = "shuffle_key",
) -> DataFrame:
    """Replicate each document by a Poisson count with its source's rate as the mean, in a global random order.

    See `compute_sampling_rates` for the target shares. The result has all columns of `docs`, followed by `copy`
    (zero-based) and the sort key `shuffle_key`; these two overwrite columns with the same names. Documents are never
    grouped by source, so source skew adds no cost.

    Sampling is based on a hash of `seed`, the id and the full text, so it is independent of partitioning. Ids and
    texts may be null or empty. Rows with duplicate ids also hash a row number, so even identical rows are sampled
    independently. Empty input returns no rows.
    """
    temp_columns = [
        unique_column_name(name, docs)
        for name in ("_rate", "_draw", "_copies", "_first")
    ]
    rate_col, key_col, copies_col, start_col = temp_columns
    source_rates = compute_sampling_rates(docs, weights, exponent, epochs).selectExpr(
        "source", f"rate AS {rate_col}"
    )
    rate_lookup = Lookup(
        source_rates, ["source"], highest=f"coalesce(max({rate_col}), 0)"
    )
    keyed_docs = _with_sampling_key(docs.drop(copy, shuffle_key), seed, key_col)
    docs_with_counts = with_sql_columns(
        rate_lookup.join(keyed_docs, null_safe=True),
        **{copies_col: poisson_draw(rate_col, key_col)},
    )
    copy_runs = with_sql_columns(
        docs_with_counts,
        **{
            start_col: f"explode(IF({copies_col} > 0, sequence(0, {copies_col} - 1, {_COPIES_PER_RUN}), NULL))"
        },
    )
    if rate_lookup.measured["highest"] > _COPIES_PER_RUN:
        # Repartition to avoid skew: a small, heavily weighted source would be exploded by the few tasks that read it.
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned_runs = copy_runs.filter(
            f"{rate_col} > {_COPIES_PER_RUN}"
        ).repartition(n_partitions, key_col, start_col)
        copy_runs = copy_runs.filter(f"{rate_col} <= {_COPIES_PER_RUN}").union(
            repartitioned_runs
        )
    copy_index_sql = f"explode(sequence({start_col}, least({start_col} + {_COPIES_PER_RUN}, {copies_col}) - 1))"
    mixed_docs = with_sql_columns(
        with_sql_columns(copy_runs, **{copy: copy_index_sql}),
        **{shuffle_key: f"xxhash64('order', {key_col}, {quote(copy)})"},
    )
    return mixed_docs.orderBy(quote(shuffle_key)).drop(*temp_columns)


def _with_sampling_key(docs: DataFrame, seed: int, key_col: str) -> DataFrame:
    key_sql = f"xxhash64({literal(seed)}, doc_id, text)"
    duplicate_ids = find_duplicate_ids(docs)
    if not duplicate_ids.row_count:
        return with_sql_columns(docs, **{key_col: key_sql})
    unique_id_docs, duplicate_id_docs = (
        duplicate_ids.join(docs, how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    # Row numbers are interchangeable among identical rows. The partition id only lets the sort split long runs of them.
    sort_keys = {
        "draw": key_sql,
        "content": row_hash_sql(docs),
        "origin": "spark_partition_id()",
    }
    disambiguated_docs = unwrap_doc_struct(
        with_row_number(
            wrap_doc_struct(duplicate_id_docs, **sort_keys), list(sort_keys)
        ),
        **{key_col: "xxhash64(draw, position)"},
    )
    return with_sql_columns(unique_id_docs, **{key_col: key_sql}).union(
        disambiguated_docs
    )
