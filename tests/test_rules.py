"""Tests for the three rule precedence modes: first match, last match and sequential application."""

import itertools
import random

import pytest

from tallybarn.operators.rules import Rule, Rules
from tests.support import assert_same_rows, collect_sorted_rows

TEXTS = ["Ranch", "ranch", "RIVIÈRE", "rivière ranch", "an", "", 'it\'s "100%" \\ odd']


def fits(rule, value, tenant, year):
    if rule.tenant not in (None, tenant) or (
        rule.from_year is not None and (year is None or year < rule.from_year)
    ):
        return False
    if rule.match_kind == "any" or value is None:
        return rule.match_kind == "any"
    return {
        "equals": value == rule.match_text,
        "caseless": value.lower() == rule.match_text.lower(),
        "contains": rule.match_text.lower() in value.lower(),
    }[rule.match_kind]


def random_rules(seed):
    choice = random.Random(seed).choice
    return [
        Rule(
            rule_no,
            "set",
            choice(["equals"] * 4 + ["caseless"] * 3 + ["contains"] * 2 + ["any"]),
            choice(TEXTS),
            choice([*TEXTS, "A", "B"]),
            choice([None, None, None, "A"]),
            choice([None, None, None, 2024]),
            choice(["place", "place", "tenant"]),
        )
        for rule_no in range(14)
    ]


@pytest.mark.parametrize("seed", range(6))
def test_random_rules_match_python_reference(spark, seed):
    rule_list = random_rules(seed)
    rules = Rules.of(reversed(rule_list))["set"].scoped("tenant", "year")
    cases = list(
        itertools.product([*TEXTS, "other", None], ["A", "B", None], [2023, 2024, None])
    )
    df = spark.createDataFrame(cases, "place string, tenant string, year int")

    def get_matching_outcomes(*case):
        return [rule.outcome for rule in rule_list if fits(rule, *case)]

    assert_same_rows(
        collect_sorted_rows(
            df.select(
                "*",
                rules.first("place"),
                rules.last("place"),
                rules.map("place"),
                rules.fits("place"),
            )
        ),
        [
            (
                *case,
                (outcomes or [None])[0],
                (outcomes or [None])[-1],
                (outcomes or case)[0],
                bool(outcomes),
            )
            for case, outcomes in (
                (case, get_matching_outcomes(*case)) for case in cases
            )
        ],
    )

    def apply_overrides(place, tenant, year):
        for rule in rule_list:
            if fits(rule, place, tenant, year):
                place, tenant = (
                    (rule.outcome, tenant)
                    if rule.set_field == "place"
                    else (place, rule.outcome)
                )
        return place, tenant, year

    assert_same_rows(
        collect_sorted_rows(rules.apply_in_order(df, "place")),
        [apply_overrides(*case) for case in cases],
    )


def test_map_applies_one_rule_and_apply_in_order_chains_rules(spark):
    rules = Rules.of(
        [Rule(1, "set", "equals", "A", "B"), Rule(2, "set", "equals", "B", "C")]
    )
    df = spark.sql("SELECT 'A' AS place")
    assert collect_sorted_rows(df.select(rules.map("place"))) == [("B",)]
    assert collect_sorted_rows(rules.apply_in_order(df, "place")) == [("C",)]


def test_scoped_rules_do_not_match_rows_without_tenant_or_year(spark):
    rules = Rules.of(
        [
            Rule(1, "set", "any", "", "x", tenant="A"),
            Rule(2, "set", "any", "", "y", from_year=2000),
        ]
    )
    df = spark.sql("SELECT 'here' AS place")
    assert collect_sorted_rows(
        df.select(rules.first("place", "none"), rules["absent"].map("place"))
    ) == [("none", "here")]


def test_filter_after_long_rule_chain_keeps_optimized_plan_small(spark):
    rules = Rules.of(
        Rule(step, "set", "equals", str(step), str(step + 1)) for step in range(40)
    )
    result_df = rules.apply_in_order(
        spark.range(3).selectExpr("string(id) AS place"), "place"
    ).filter("place = '40'")
    assert len(result_df._jdf.queryExecution().optimizedPlan().toString()) < 50_000
    assert result_df.count() == 3


def test_rejects_oversized_rule_table(spark):
    rules_df = spark.range(11).selectExpr(
        "id AS rule_no", *[f"'x' AS {name}" for name in Rule._fields[1:]]
    )
    with pytest.raises(ValueError, match="more than 10 rules"):
        Rules.load(rules_df, max_rules=10)


def test_rejects_unknown_match_kind(spark):
    with pytest.raises(ValueError, match="rule 7"):
        Rules.of([Rule(7, "set", "resembles", "a", "b")]).first("place")
