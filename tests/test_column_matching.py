import random
from fractions import Fraction

from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.metric_history import get_known_columns
from tableaudit.schemas import METRICS
from tests.helpers import assert_rows, march_datetime

RESOLUTION_COLUMNS = "column_name, is_misspelled, resolved_column, similarity"


def build_column_index(table, names):
    return ColumnIndex(
        get_known_columns(
            table(
                METRICS,
                *(("A", name, "Completeness", 1.0, march_datetime(1)) for name in names)
            )
        )
    )


def similarity(left: str, right: str) -> Fraction:
    distances = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, distances = distances, [i]
        for j, right_char in enumerate(right):
            distances.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return 1 - Fraction(distances[-1], max(len(left), len(right)))


def test_misspelled_names_resolve_at_60_percent_similarity_or_higher(
    table, either_join
):
    column_index = build_column_index(
        table, ["Région", "abcde", "note_b", "note_a", "*"]
    )
    names = ["RÉGION", "region", "abcxy", "abxyz", "note_c", " abcde", "*", "", None]
    rules_df = table(
        "dataset_name string, column_name string",
        *(("A", name) for name in names),
        ("B", "abcde")
    )
    assert_rows(
        column_index.resolve(rules_df),
        RESOLUTION_COLUMNS,
        ("RÉGION", False, "Région", 1.0),
        ("region", True, "Région", 5 / 6),
        ("abcxy", True, "abcde", 0.6),
        ("abxyz", True, None, None),
        ("note_c", True, "note_a", 5 / 6),
        (" abcde", True, "abcde", 5 / 6),
        ("*", True, None, None),
        ("", False, None, None),
        (None, False, None, None),
        ("abcde", True, None, None),
    )


def test_substring_join_matches_brute_force_comparison(table):
    rng, alphabet = random.Random(3), "abcdé😀_"

    def misspell(name: str) -> str:
        for _ in range(rng.randint(1, 1 + len(name) * 2 // 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", rng.choice(alphabet)])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    known_names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 24))) for _ in range(50)}
    )
    typos = sorted(
        {misspell(name) for name in known_names for _ in range(15)} - {"", *known_names}
    )
    expected = []
    for typo in typos:
        closest = max(known_names, key=lambda name: similarity(typo, name))
        score = similarity(typo, closest)
        expected.append(
            (typo, True, closest, float(score))
            if score >= Fraction(3, 5)
            else (typo, True, None, None)
        )
    rules_df = table(
        "dataset_name string, column_name string", *(("A", typo) for typo in typos)
    )
    assert_rows(
        build_column_index(table, known_names).resolve(rules_df),
        RESOLUTION_COLUMNS,
        *expected
    )
