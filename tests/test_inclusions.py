import random
from itertools import combinations, permutations

from tableaudit.operators.checks import check_table
from tableaudit.operators.inclusions import (
    find_composite_inclusions,
    find_inclusions,
    build_foreign_key_rules,
)
from tableaudit.plans.rule_intake import RuleCatalog
from tableaudit.queries.retail import read_data_tables
from tableaudit.rules import Rule
from tableaudit.schemas import RULES
from tests.helpers import assert_rows


def test_orphans_are_counted_per_row_without_fan_out_from_duplicate_parents(table):
    long_text = "x" * 999
    tables = {
        "visits": table(
            "`who.id` int, text string",
            *[(1, "1")] * 7,
            (2, long_text),
            (9, f"{long_text}y"),
            (None, ""),
        ),
        "people": table(
            "column bigint, name string, age double",
            (1, long_text, 1.0),
            (1, "", 2.0),
            (2, None, 9.0),
        ),
        "nobody": table("id int"),
        "flags": table("is_set boolean", (True,)),
    }
    assert_rows(
        find_inclusions(tables, min_share=0.6),
        "column_name, referenced_column, shared_values, orphan_rows, containment, coverage, distinctness, proposed",
        ("who.id", "column", 2, 1, 8 / 9, 1.0, 2 / 3, True),
        ("column", "who.id", 2, 0, 1.0, 2 / 3, 3 / 9, False),
        ("text", "name", 2, 8, 0.2, 1.0, 1.0, False),
        ("name", "text", 2, 0, 1.0, 0.5, 0.4, False),
    )
    assert find_inclusions({"flags": tables["flags"]}).collect() == []


def test_star_schema_foreign_keys_are_discovered_and_run_as_catalog_rules(
    spark, sf_dir, store
):
    tables = read_data_tables(spark, sf_dir)
    catalog = RuleCatalog.create(store)
    inclusions_df = find_inclusions(tables).filter("table_name = 'fact_sales'")
    assert [
        catalog.add_rules(build_foreign_key_rules(inclusions_df)).count()
        for _ in range(2)
    ] == [3, 0]
    rules = list(map(Rule.from_stored, store.read(RULES).collect()))
    assert {
        (rule.column, rule.referenced_table, rule.referenced_column) for rule in rules
    } == {
        (f"{name}_id", f"dim_{name}s", f"{name}_id")
        for name in ("customer", "product", "store")
    }
    orphan_counts = {
        row.column_name: row.orphan_rows
        for row in inclusions_df.filter("proposed").collect()
    }
    for verdict in check_table(tables["fact_sales"], rules, tables).collect():
        null_count = (
            tables["fact_sales"].filter(f"{verdict.column_name} IS NULL").count()
        )
        assert (
            verdict.offending_rows
            == orphan_counts[verdict.column_name] + null_count
            > null_count
        )


def test_composite_inclusions_match_brute_force(table):
    rng = random.Random(0)
    stock = [
        (shop, item, (shop + item) % 7)
        for shop in range(7)
        for item in range(7)
        if rng.random() < 0.4
    ]
    sold = [rng.choice(stock)[::-1] for _ in range(200)] + [
        (0, 9, 1),
        (None, 1, 1),
        (3, None, None),
    ]
    rows_by_table = {"stock": stock, "sold": sold, "unsold": []}
    column_names = ["0", "a.b", "column"]

    def compute_inclusion_metrics(
        child: str, parent: str, pairs: tuple
    ) -> tuple[int, float]:
        parent_keys = {
            tuple(row[parent_index] for _, parent_index in pairs)
            for row in rows_by_table[parent]
        }
        child_keys = [
            tuple(row[child_index] for child_index, _ in pairs)
            for row in rows_by_table[child]
        ]
        matches = [key in parent_keys for key in child_keys if None not in key]
        return matches.count(False), matches.count(True) / max(len(matches), 1)

    expected = []
    for child, parent in permutations(rows_by_table, 2):
        for child_indices in (*combinations(range(3), 2), (0, 1, 2)):
            for parent_indices in permutations(range(3), len(child_indices)):
                pairs = tuple(zip(child_indices, parent_indices))
                subsets = (
                    subset for size in (1, 2, 3) for subset in combinations(pairs, size)
                )
                if all(
                    compute_inclusion_metrics(child, parent, subset)[1] >= 0.9
                    for subset in subsets
                ):
                    key_columns = (
                        [column_names[i] for i in indices]
                        for indices in (child_indices, parent_indices)
                    )
                    expected.append(
                        (
                            child,
                            *key_columns,
                            *compute_inclusion_metrics(child, parent, pairs),
                        )
                    )
    assert ("sold", column_names, column_names[::-1], 1, 200 / 201) in expected
    tables = {
        name: table("`0` int, `a.b` bigint, column int", *rows)
        for name, rows in rows_by_table.items()
    }
    inclusions_df = find_composite_inclusions(tables)
    assert_rows(
        inclusions_df,
        "table_name, columns, referenced_columns, orphan_rows, containment",
        *expected,
    )


def test_single_column_inclusions_do_not_imply_composite_inclusion(table):
    tables = {
        "child": table("a string, b string", ("x,", "y"), ("x", ",y")),
        "parent": table("a string, b string", ("x,", ",y"), ("x", "y")),
    }
    assert find_inclusions(tables).filter("proposed").count() == 4
    assert find_composite_inclusions(tables).collect() == []
