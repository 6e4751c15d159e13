import pytest

from tableaudit.operators import reconciliation
from tableaudit.operators.reconciliation import reconcile, filter_mismatched_ranges
from tests.helpers import NAN, assert_rows

SCHEMA = "id bigint, `a.b` double, place double, tags map<string, int>"
COLUMNS = "id, difference, source_rows, replica_rows, changed_columns"


def test_reconcile_classifies_each_difference_type(table, either_join):
    common = [(1, NAN, None, {"x": 1}), (1, 1.0, 1.0), (2**63 - 1, 1.0)]
    source = [
        (2, 1.0),
        (4, 1.0),
        (5, 7.0, None),
        (6, 1.0, 1.0),
        (6, 2.0, 2.0),
        (None, 1.0),
        (7, 0.0),
        (-(2**63), 1.0),
    ]
    replica = [
        (3, 1.0),
        (4, 1.0),
        (4, 1.0),
        (5, None, 7.0),
        (6, 1.0, 2.0),
        (6, 2.0, 1.0),
        (None, 2.0),
        (7, -0.0),
    ]
    result = reconcile(
        table(SCHEMA, *common, *source), table(SCHEMA, *replica, *common), ["ID"]
    )
    assert_rows(
        result.keys,
        COLUMNS,
        (2, "lost", 1, 0, []),
        (-(2**63), "lost", 1, 0, []),
        (3, "added", 0, 1, []),
        (4, "recounted", 1, 2, []),
        (5, "changed", 1, 1, ["a.b", "place"]),
        (6, "changed", 2, 2, []),
        (None, "changed", 1, 1, ["a.b"]),
    )
    diff_df = result.rows.select("row.*", "*").filter("id IN (4, 5)")
    assert_rows(
        diff_df,
        "id, place, source_rows, replica_rows",
        (4, None, 1, 2),
        (5, None, 1, 0),
        (5, 7.0, 0, 1),
    )


def test_reconcile_handles_equal_tables_empty_tables_and_composite_keys(table):
    df = table("shop string, id int", ("a", 1), ("a", None), (None, 1))
    assert reconcile(df, df.select("id", "shop"), ["shop"]).keys.collect() == []
    assert reconcile(df.limit(0), df.limit(0), ["id"]).rows.collect() == []
    missing_keys_df = reconcile(df, df.dropna(), ["shop", "id"]).keys
    assert_rows(
        missing_keys_df, "shop, id, difference", ("a", None, "lost"), (None, 1, "lost")
    )
    with pytest.raises(ValueError, match="same columns"):
        reconcile(df, table("shop string, id bigint"), ["id"])


@pytest.mark.parametrize(
    "key",
    ["IF(id = 0, 9000000000000000000, id)", "md5(string(id))"],
    ids=["ids", "texts"],
)
def test_keeps_only_rows_in_mismatched_leaf_ranges(spark, monkeypatch, key):
    monkeypatch.setattr(reconciliation, "_FAN_OUT_BITS", 6)
    sides_df = spark.range(100_000).selectExpr("id", "explode(array(0L, 1L)) AS side")
    combined_df = sides_df.selectExpr(key, "IF(id = 777, side, id)", "side", "1 - side")
    candidates_df = filter_mismatched_ranges(
        combined_df.toDF("key", "value", "source_rows", "replica_rows"), ["key"]
    )
    assert (
        candidates_df.count() <= 2 * reconciliation.LEAF_ROWS
        and candidates_df.filter("value < 2").count() == 2
    )
