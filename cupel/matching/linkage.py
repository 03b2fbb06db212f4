"""Unsupervised probabilistic record linkage for customer ids (Fellegi and Sunter, 1969).

Each field of a pair is assigned a comparison level; missing values contribute no evidence. A level's weight
depends on its rate among matches (m probability) relative to non-matches (u probability). The u probabilities
are estimated directly; the m probabilities and the match prior are learned by expectation maximisation (EM).
EM runs on counts of agreement patterns, of which there are a few hundred regardless of the number of customers.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    day,
    exp,
    get,
    lead,
    levenshtein,
    lit,
    log,
    lower,
    month,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from cupel.functions.codes import UNKNOWN
from cupel.functions.dates import EARLIEST_BIRTHDATE
from cupel.layer import Layer
from cupel.operators.blocking import BlockingRule, generate_candidate_pairs
from cupel.operators.joins import Lookup, join_all
from cupel.plans.gold import build_customer_rows
from cupel.session import create_local_dataframe
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse

# Comparison levels per field, best first. Names use edit distance, where "different" means three or more edits.
COMPARISON_LEVELS = {
    "first_name": ("equal", "one edit", "two edits", "different"),
    "last_name": ("equal", "one edit", "two edits", "different"),
    "birthdate": ("equal", "different"),
    "gender": ("equal", "different"),
    "country": ("equal", "different"),
}
COMPARISON_FIELDS = tuple(COMPARISON_LEVELS)

# These fields get a term frequency adjustment: a match on a rare value weighs more than one on a common value.
_TERM_FREQUENCY_FIELDS = ("first_name", "last_name", "birthdate")
# Blocking tolerates any one of birth date, first name and last name being missing or changed. Names alone would pair
# everyone with the same common name, so two birth date parts must also match, unless one side has no birth date.
_BORN = ("birthdate",)
_NAMES = ("first_name", "last_name")
_DATE_PARTS = {"birth_year": year, "birth_month": month, "birth_day": day}
BLOCKING_RULES = [
    *(BlockingRule(_BORN, names) for names in (_NAMES, _NAMES[:1], _NAMES[1:])),
    *(BlockingRule((*_NAMES, *parts)) for parts in combinations(_DATE_PARTS, 2)),
    BlockingRule((), _NAMES, unless_known="birthdate"),
]

_NON_MATCH_GROUP_SIZE = 256
_EM_ITERATIONS = 50

Rates = dict[tuple[str, str], float]
PatternCounts = dict[tuple[str | None, ...], int]


@dataclass(frozen=True)
class LinkModel:
    """The m (``same_person``) and u (``strangers``) probabilities per (field, level), and the match prior."""

    same_person: Rates
    strangers: Rates
    prior: float


def link_customers(warehouse: Warehouse, silver: Layer) -> DataFrame:
    """Write the model parameters and the scored pairs, and return the pairs with their ``match_probability``.

    All pairs that satisfy one of the ``BLOCKING_RULES`` are compared. Exact duplicates are represented by their
    lowest id, so three identical records produce two pairs, both with that id.
    """
    customers = materialize(_with_value_counts(materialize(_prepare_customers(silver))))
    with_date_parts = customers.withColumns(
        {name: extract("birthdate") for name, extract in _DATE_PARTS.items()}
    )
    pairs = generate_candidate_pairs(with_date_parts, COMPARISON_FIELDS, BLOCKING_RULES)
    sides = {
        side: customers.select(col("id").alias(side), struct("*").alias(f"of_{side}"))
        for side in "ab"
    }
    lookups = (
        Lookup(table, [side], "inner", stored=True) for side, table in sides.items()
    )
    comparisons = materialize(_compare_pairs(join_all(pairs, *lookups)))

    num_customers, u_probs, mean_frequencies = _estimate_non_match_rates(customers)
    model = fit(
        _count_patterns(comparisons),
        u_probs,
        all_pairs=num_customers * (num_customers - 1) / 2,
    )
    rates = [
        (*level, model.same_person[level], u_prob, model.prior)
        for level, u_prob in u_probs.items()
    ]
    schema = "field string, level string, same_person_rate double, stranger_rate double, prior double"
    warehouse.table("silver", "customer_link_model").replace(
        create_local_dataframe(warehouse.spark, rates, schema).coalesce(1)
    )

    links = comparisons.select(
        col("a").alias("cst_id_a"),
        col("b").alias("cst_id_b"),
        _match_probability(model, mean_frequencies).alias("match_probability"),
        *(col(name).alias(f"{name}_agreement") for name in COMPARISON_FIELDS),
    )
    return warehouse.table("silver", "customer_links").replace(links)


def fit(pattern_counts: PatternCounts, u_probs: Rates, all_pairs: float) -> LinkModel:
    """Fit the model to agreement pattern counts using EM. Pairs that were not compared count as non-matches."""
    m_probs = {
        (name, level): (
            0.8 if level == "equal" else 0.2 / (len(COMPARISON_LEVELS[name]) - 1)
        )
        for name, level in u_probs
    }
    prior = (sum(pattern_counts.values()) / 2 + 0.5) / (all_pairs + 1)
    for _ in range(_EM_ITERATIONS):
        total_matches, level_counts = 0.0, Counter()
        for pattern, count in pattern_counts.items():
            levels = [
                level
                for level in zip(COMPARISON_FIELDS, pattern, strict=True)
                if level[1]
            ]
            odds = (
                prior
                / (1 - prior)
                * math.prod(m_probs[level] / u_probs[level] for level in levels)
            )
            expected_matches = count * odds / (1 + odds)
            total_matches += expected_matches
            level_counts.update(dict.fromkeys(levels, expected_matches))
        m_probs, prior = _smoothed_rates(level_counts), (total_matches + 0.5) / (
            all_pairs + 1
        )
    return LinkModel(m_probs, u_probs, prior)


def _prepare_customers(silver: Layer) -> DataFrame:
    """Return one row of normalized values per id. Blanks, unknown labels and placeholder dates become null."""

    def normalize_field(name: str) -> Column:
        if name == "birthdate":
            return when(col(name) >= EARLIEST_BIRTHDATE, col(name))
        return when(~col(name).isin("", UNKNOWN), lower(name))

    by_id = build_customer_rows(silver).groupBy(col("customer_id").alias("id"))
    return by_id.agg(
        *(F.min(normalize_field(name)).alias(name) for name in COMPARISON_FIELDS)
    )


def _with_value_counts(customers: DataFrame) -> DataFrame:
    """Add ``<field>_sharers``, the number of other customers with the same value, for each field."""
    counts = [
        customers.groupBy(name).agg((F.count("*") - 1).alias(f"{name}_sharers"))
        for name in COMPARISON_FIELDS
    ]
    return join_all(
        customers, *(Lookup(table, table.columns[:1], reduced=True) for table in counts)
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the comparison level of each field for the customer structs ``of_a`` and ``of_b``."""

    def compare_field(name: str) -> Column:
        left = col(f"of_a.{name}")
        right = col(f"of_b.{name}")
        levels = list(COMPARISON_LEVELS[name])
        distance = (
            levenshtein(left, right)
            if name.endswith("_name")
            else (left != right).cast("int")
        )
        return get(
            lit(levels),
            when(distance >= len(levels), len(levels) - 1).otherwise(distance),
        )

    return pairs.select(
        col("of_a.id").alias("a"),
        col("of_b.id").alias("b"),
        *(compare_field(name).alias(name) for name in COMPARISON_FIELDS),
        *(f"of_a.{name}_sharers" for name in _TERM_FREQUENCY_FIELDS),
    )


def _count_patterns(comparisons: DataFrame) -> PatternCounts:
    return {
        row[:-1]: row[-1]
        for row in comparisons.groupBy(*COMPARISON_FIELDS).count().collect()
    }


def _estimate_non_match_rates(
    customers: DataFrame,
) -> tuple[int, Rates, dict[str, float]]:
    """Return the customer count, the u probabilities, and the mean number of other customers sharing a value.

    The probability of equal values is computed exactly from the value counts. The other levels are estimated by
    pairing each customer with the next one in hash order.
    """
    stats = customers.agg(
        F.count("*").alias("size"),
        *(
            struct(F.count(name), zeroifnull(avg(f"{name}_sharers"))).alias(name)
            for name in COMPARISON_FIELDS
        ),
    ).first()
    id_hash = xxhash64("id")
    window = Window.partitionBy(
        pmod(id_hash, stats.size // _NON_MATCH_GROUP_SIZE + 1)
    ).orderBy(id_hash)
    sample_pairs = customers.select(
        struct("*").alias("of_a"), lead(struct("*")).over(window).alias("of_b")
    )
    level_counts = Counter()
    for pattern, count in _count_patterns(_compare_pairs(sample_pairs)).items():
        level_counts.update(
            dict.fromkeys(zip(COMPARISON_FIELDS, pattern, strict=True), count)
        )

    u_probs = _smoothed_rates(level_counts)
    mean_frequencies = {}
    for name in COMPARISON_FIELDS:
        non_null_count, mean_frequencies[name] = stats[name]
        if mean_frequencies[name]:
            u_probs[name, "equal"] = mean_frequencies[name] / (non_null_count - 1)
    return stats.size, u_probs, mean_frequencies


def _smoothed_rates(level_counts: Counter) -> Rates:
    """Convert level counts to rates per field, with additive smoothing of 0.5 to avoid zero probabilities."""
    return {
        (name, level): (level_counts[name, level] + 0.5)
        / sum(level_counts[name, other] + 0.5 for other in levels)
        for name, levels in COMPARISON_LEVELS.items()
        for level in levels
    }


def _match_probability(model: LinkModel, mean_frequencies: dict[str, float]) -> Column:
    log_odds = lit(math.log(model.prior / (1 - model.prior)))
    for (name, level), u_prob in model.strangers.items():
        match_weight = lit(math.log(model.same_person[name, level] / u_prob))
        if level == "equal" and name in _TERM_FREQUENCY_FIELDS:
            match_weight += log(
                try_divide(lit(mean_frequencies[name]), f"{name}_sharers")
            )
        log_odds += when(col(name) == level, match_weight).otherwise(0.0)
    return 1 / (1 + exp(-log_odds))
