"""Record linkage tests. All personal data is synthetic."""

import random
import string
from itertools import combinations

from tableaudit.operators import record_linkage
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.record_linkage import link_records
from tableaudit.session import settings
from tests.helpers import assert_same_table, physical_plan

SCHEMA = "person int, `given.name` string, cells string, phone bigint, town string, id string"
COMPARISON_COLUMNS = ["given.name", "cells", "phone", "town", "id"]


def people() -> list[tuple]:
    """Generate synthetic person records, duplicating half of them with data entry errors.

    A third of the people share one town and a fifth have a placeholder phone number. Some have another person's
    given name as their family name, which should not be treated as a field swap.
    """
    rng, rows = random.Random(0), []
    for person in range(900):
        given, family, email = (
            "".join(rng.choices(string.ascii_lowercase, k=length))
            for length in (6, 8, 14)
        )
        phone = rng.randrange(10**9) * (person % 10 > 1)
        town = f"town {rng.randrange(40) * (person % 3 > 0)}"
        family = rows[-1][1] if person % 6 == 5 else family
        rows.append((person, given, family, phone, town, email))
        noisy_variants = [
            (family, given, phone, None, email),
            (f" {given.upper()}", family[:3] + family[4:], None, town, email),
            (f"x{given[1:]}", family, phone, town, ""),
        ]
        rows += [
            (person, *variant)
            for variant in noisy_variants[person % 6 : person % 6 + 1]
        ]
    return rows


def test_links_noisy_duplicates_without_false_positives(table):
    records_df = table(SCHEMA, *people())
    linkage = link_records(records_df, COMPARISON_COLUMNS)
    rows = linkage.records.collect()
    pair_outcomes = [
        (a.person == b.person, a.cluster_id == b.cluster_id)
        for a, b in combinations(rows, 2)
    ]
    assert len(rows) == records_df.count()
    assert (
        pair_outcomes.count((True, False)) <= 0.03 * 450
        and pair_outcomes.count((False, True)) == 0
    )

    weights = {
        (row.column_name, row.agreement): row.bits for row in linkage.weights.collect()
    }
    assert (
        weights["id", "equal"] > weights["town", "equal"] + 3
        and weights["id", "different"] < 0 < weights["cells", "swapped"]
    )
    assert_same_table(
        link_records(
            records_df.orderBy("id").repartition(3), COMPARISON_COLUMNS
        ).records,
        linkage.records,
    )


def test_linkage_handles_blank_records_and_empty_input(table):
    records_df = table(
        "name string, cluster_id string", (None, "old"), ("", "old"), ("someone", "old")
    )
    cluster_ids = {
        row.name: row.cluster_id
        for row in link_records(records_df, ["name"]).records.collect()
    }
    assert cluster_ids[None] == cluster_ids[""] != cluster_ids["someone"]
    assert link_records(records_df.limit(0), ["name"]).records.collect() == []


def test_records_and_candidate_pairs_are_not_broadcast_even_for_small_files(
    table, store, monkeypatch
):
    original_compare = record_linkage._compared
    plans = []

    def compare_and_capture_plan(*args):
        pairs_df = original_compare(*args)
        plans.append(physical_plan(pairs_df))
        return pairs_df

    monkeypatch.setattr(record_linkage, "_compared", compare_and_capture_plan)
    store.write(table(SCHEMA, *people()[:60]), "people")
    assert link_records(store.read("people"), COMPARISON_COLUMNS).records.count() == 60
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_records_are_not_broadcast_when_clusters_exceed_broadcast_threshold(
    spark, store
):
    store.write(spark.range(0, 10_000, 1, 1).selectExpr("id % 2 AS person"), "people")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        cluster_lookup = Lookup(spark.range(70_000).toDF("person"), ["person"])
        assert "SortMergeJoin" in physical_plan(
            cluster_lookup.join(store.read("people"))
        )
