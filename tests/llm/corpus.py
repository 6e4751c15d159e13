"""Synthetic documents for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

# AQE would coalesce the small test partitions into one, hiding how rows are distributed.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a deterministic text of `n_words` synthetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join("bacedifogu"[int(digit)] for digit in f"{word_id:04d}")
        for word_id in word_ids
    )


REPEATED_TEXT = prose(1, 120)
LONG_TEXT = "\n".join(prose(seed, 400) for seed in range(1000, 1600))
# Two words that collide under polynomial hashing modulo 2 ** 64.
THUE_MORSE = [
    "".join(letters[pos.bit_count() % 2] for pos in range(2048))
    for letters in ("ab", "ba")
]

# Extra columns of the edge-case documents, named to collide with columns that the operators use.
COLLIDING_COLUMNS = (
    "doc",
    "_salt",
    "_key",
    "block",
    "key",
    "count",
    "position",
    "rate",
    "Score",
    "kept",
    "copy",
    "shard",
    "n_lines",
    "token_ids",
    "held_out",
    "toxic",
    "quality",
    "component_id",
    "result",
    "doc.text",
    "runs",
    "term",
    "row",
    "id",
)
EDGE_CASE_SCHEMA = ", ".join(
    [
        "doc_id bigint",
        *(
            f"`{name}` string"
            for name in ("text", "lang", "source", *COLLIDING_COLUMNS)
        ),
    ]
)

# Covers nulls in each standard column, empty and blank texts, a duplicate row, a duplicate text under another ID,
# and a text larger than 1 MB.
EDGE_CASE_ROWS = [
    (*row, *COLLIDING_COLUMNS)
    for row in [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\v\f\r", "en", None),
        (4, REPEATED_TEXT, "en", "web"),
        (4, REPEATED_TEXT, "en", "web"),
        (5, REPEATED_TEXT, "de", "books"),
        (6, LONG_TEXT, "en", "books"),
        (-7, "Größe 日本語 🙂 \x00 x", "de", "web"),
        (None, prose(2, 30), "en", "web"),
    ]
]


def preserves_other_columns(rows: list, *replaced_columns: str) -> bool:
    return all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in replaced_columns
    )


def make_skewed_df(spark: SparkSession, hot_id: str = "1") -> DataFrame:
    """Build 3,000 rows where every third has the ID `hot_id` (a SQL expression) and the text 'the same'.

    All other rows are unique.
    """
    return spark.range(3000, numPartitions=12).selectExpr(
        f"IF(id % 3 = 1, {hot_id}, id) AS doc_id",
        "IF(id % 3 = 1, 'the same', string(id)) AS text",
        "'web' AS source",
    )
