import random
from collections import Counter

import pytest

from tableaudit.operators.repairs import repair_by_majority
from tests.helpers import assert_rows

SCHEMA = "row int, `post.code` int, given string, value string"


def test_repairs_match_majority_vote_per_group(table, either_join):
    rng, rows = random.Random(0), []
    for row_id in range(300):
        postcode = rng.choice([None, 0, 0, 0, rng.randrange(30)])
        country = rng.choice(["", "x", "x", None])
        rows.append(
            (
                row_id,
                postcode,
                country,
                rng.choice([f"town {postcode}"] * 4 + ["elsewhere", None]),
            )
        )
    rows += rows[:9]
    expected_rows, expected_changes = [], []
    for row_id, *group_key, town in rows:
        votes = Counter(
            row[3] for row in rows if list(row[1:3]) == group_key and None not in row
        )
        expected_town = next(
            (value for value, count in votes.items() if 5 * count > 3 * votes.total()),
            town,
        )
        expected_rows.append((row_id, *group_key, expected_town))
        expected_changes += [
            (row_id, expected_town, votes[expected_town], votes.total())
        ] * (expected_town != town)
    addresses_df = table(SCHEMA, *rows)
    result = repair_by_majority(
        addresses_df, ["post.code", "GIVEN"], "Value", majority=0.6
    )
    assert expected_changes and result.rows.dtypes == addresses_df.dtypes
    assert_rows(result.rows, "row, post.code, given, value", *expected_rows)
    changes_df = result.changes.select("row.row", "expected", "votes", "voters")
    assert_rows(changes_df, "row, expected, votes, voters", *expected_changes)


def test_tied_and_all_null_groups_are_unchanged(table):
    rows = [(1, 1, "", "a"), (2, 1, "", "b"), (3, 1, "", None), (4, 2, "", None)]
    result = repair_by_majority(table(SCHEMA, *rows), ["post.code"], "value")
    assert_rows(result.rows, "row, post.code, given, value", *rows)
    assert (
        result.changes.collect()
        == repair_by_majority(table(SCHEMA), [], "value").rows.collect()
        == []
    )
    with pytest.raises(ValueError, match="majority"):
        repair_by_majority(table(SCHEMA), ["row"], "value", majority=0.4)
