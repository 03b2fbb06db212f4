"""Test record linkage against a population with known duplicates. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from cupel import schemas
from cupel.matching import jobs
from tests.support import write_snapshot

PEOPLE, DUPLICATED = 3000, 300


def generate_person(rng):
    first, last = (
        "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(n))
        for n in (2, 3)
    )
    birth_date = date(1950, 1, 1) + timedelta(rng.randrange(18_000))
    return (
        first,
        last,
        birth_date,
        rng.choice("FM"),
        rng.choice(["DE", "US", "France", "Peru"]),
    )


def make_noisy_duplicate(rng, first, last, birth_date, gender, country):
    return rng.choice(
        [
            (first.upper(), f" {last}", birth_date, None, country),
            (first, last[1:], birth_date, gender, None),
            (first + "x", last + "y", birth_date, gender, country),
            (first, last[1] + last[0] + last[2:], None, gender, country),
            (None, last, birth_date, gender, country),
            (first, generate_person(rng)[1], birth_date, gender, country),
        ]
    )


def collect_customer_links(spark, data_dir, people):
    keyed_rows = [
        (customer_id, f"K{customer_id}", *person)
        for customer_id, person in enumerate(people)
    ]
    tables = {
        schemas.CUSTOMERS: [(*row[:4], None, row[5], None) for row in keyed_rows],
        schemas.CUSTOMER_DETAILS: [(row[1], row[4], None) for row in keyed_rows],
        schemas.LOCATIONS: [(row[1], row[6]) for row in keyed_rows],
    }
    return jobs.link_customers_learned(
        spark, write_snapshot(data_dir, tables)
    ).collect()


def test_finds_injected_duplicates_without_labels(spark, tmp_path):
    rng = Random(0)
    people = [generate_person(rng) for _ in range(PEOPLE)]
    people += [make_noisy_duplicate(rng, *person) for person in people[:DUPLICATED]]
    predicted_matches = {
        row[:2]
        for row in collect_customer_links(spark, tmp_path, people)
        if row.match_probability > 0.5
    }
    true_positives = predicted_matches & {(i, PEOPLE + i) for i in range(DUPLICATED)}
    assert len(true_positives) >= 0.95 * DUPLICATED
    assert len(true_positives) >= 0.95 * len(predicted_matches)


def test_large_group_of_identical_records_yields_one_pair_per_duplicate(
    spark, tmp_path
):
    rng = Random(1)
    people = [("Walk", "In", date(1970, 1, 1), "F", "DE")] * 1000 + [
        generate_person(rng) for _ in range(2000)
    ]
    pairs = sorted(
        row[:2]
        for row in collect_customer_links(spark, tmp_path, people)
        if row.cst_id_b < 1000
    )
    assert pairs == [(0, i) for i in range(1, 1000)]


def test_earlier_record_with_same_name_does_not_mask_best_match(spark, tmp_path):
    same_name_records = [
        ("John", "Smith", date(1950, 2, 3), "M", "Peru"),
        ("John", "Smith", date(1980, 5, 6), "M", "DE"),
    ]
    links = collect_customer_links(
        spark, tmp_path, [*same_name_records, ("Jon", "Smith", None, "M", "DE")]
    )
    assert {(0, 2), (1, 2)} <= {row[:2] for row in links}


def test_linkage_handles_null_keys_and_empty_input(spark, null_keys_dir, empty_dir):
    links = jobs.link_customers_learned(spark, null_keys_dir).collect()
    assert links
    assert all(
        row.cst_id_a < row.cst_id_b and 0 <= row.match_probability <= 1 for row in links
    )
    assert jobs.link_customers_learned(spark, empty_dir).isEmpty()
