import random
import re
import string

from tableaudit.operators.patterns import MAX_PATTERN_LENGTH, learn_patterns
from tableaudit.queries.retail import read
from tests.helpers import assert_rows, assert_same_table

# Deliberate corruptions that each column's learned pattern must reject.
CORRUPTIONS = {
    "email": [
        lambda value: value.replace("@", ""),
        lambda value: value[: value.find("@") + 1],
    ],
    "barcode": [
        lambda value: value[:-1],
        lambda value: f"{value[:-1]}x",
        lambda value: f"{value}0",
    ],
    **dict.fromkeys(["country", "channel", "status"], [lambda value: f"{value}7"]),
}


def test_patterns_include_common_formats_and_exclude_rare_formats(table):
    rng = random.Random(0)

    def make_row(row_id: int) -> tuple:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(3, 9)))
        if row_id % 100 == 0:
            return "n/a " * 999, "", "1", "", None, row_id
        phone = (
            f"({row_id % 900 + 100}) {row_id:04d}"
            if row_id % 3
            else f"+{row_id * 7919}"
        )
        return phone, f"{word}[{row_id:05d}]", f"{row_id:06d}", "", None, row_id

    df = table(
        "phone string, `a.b` string, name string, empty string, none string, id int",
        *map(make_row, range(1000)),
    )
    patterns_df = learn_patterns(df)
    assert_rows(
        patterns_df,
        "column_name, value_count, pattern, matching_rows",
        ("phone", 1000, r"^(?:\([0-9]{3}\)\ [0-9]{4}|\+[0-9]+)$", 990),
        ("a.b", 1000, r"^[a-z]+\[[0-9]{5}\]$", 990),
        ("name", 1000, "^[0-9]{6}$", 990),
        ("empty", 1000, "^$", 1000),
    )
    assert_same_table(learn_patterns(df.orderBy("name").repartition(3)), patterns_df)
    assert (
        learn_patterns(df.limit(0)).collect()
        == learn_patterns(df.select("id")).collect()
        == []
    )


def test_patterns_meet_length_limit_and_coverage_for_arbitrary_strings(table):
    rng = random.Random(0)
    alphabets = [
        string.printable + "äß日本🙂\0¤§\u2028",
        "aA9 .",
        "^]\\-&[",
        "é\u0301",
        "\n",
    ]
    lengths = [rng.randrange(upper_bound) for upper_bound in (3, 9, 99) * 500]
    rows = [
        tuple("".join(rng.choices(alphabet, k=length)) for alphabet in alphabets)
        for length in lengths
    ]
    rows.append(tuple(alphabet * 20_000 for alphabet in alphabets[1:]))
    df = table(", ".join(f"c{i} string" for i in range(len(alphabets))), *rows)
    for coverage in (0.9, 1):
        pattern_rows = learn_patterns(df, coverage).collect()
        assert len(pattern_rows) == len(alphabets)
        for row in pattern_rows:
            assert (
                len(row.pattern) <= MAX_PATTERN_LENGTH
                and row.matching_rows >= coverage * row.value_count
            ), row
