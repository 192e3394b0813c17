"""Compile the finance team's rule table into column expressions.

Rules are configuration: a few hundred manually maintained rows, collected once with a size limit. They
are embedded in the query plan, so classifying a posting requires no join or shuffle and works unchanged
on streaming DataFrames.

A rule *matches* a value when its ``tenant`` is null or equals the row's tenant, its ``from_year`` is null
or at most the row's fiscal year, and its ``match_kind`` is satisfied: ``any`` always matches, ``equals``
compares exactly, and ``caseless`` and ``contains`` lowercase both strings first. Nulls match only ``any``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions import ColumnOrName, column
from tallybarn.operators.pushdown import block_filter_pushdown

MAX_RULES = 20_000
_WHOLE_TENANT = "whole tenant"


class Rule(NamedTuple):
    """One row of the rule table. Only override rules have a ``set_field``."""

    rule_no: int
    rule_set: str
    match_kind: str
    match_text: str
    outcome: str
    tenant: str | None = None
    from_year: int | None = None
    set_field: str | None = None


@dataclass(frozen=True)
class Rules:
    """An ordered collection of rules, with the names of the tenant and fiscal year columns to match against.

    ``rules["pillar"]`` selects one rule set and :meth:`scoped` sets the column names. Rows without a tenant
    or fiscal year never match a rule that requires one.
    """

    lines: tuple[Rule, ...]
    tenant: str | None = None
    year: str | None = None
    trace: str | None = None

    @classmethod
    def of(cls, rules: Iterable[Rule]) -> Rules:
        """Create an instance from the given rules, sorted by ``rule_no``."""
        return cls(tuple(sorted(rules, key=lambda rule: rule.rule_no)))

    @classmethod
    def load(cls, rules_df: DataFrame, max_rules: int = MAX_RULES) -> Rules:
        """Collect the rule table to the driver, raising ``ValueError`` if it has more than ``max_rules`` rows."""
        rows = rules_df.selectExpr(*Rule._fields).limit(max_rules + 1).collect()
        if len(rows) > max_rules:
            raise ValueError(f"the rule table holds more than {max_rules} rules")
        return cls.of(Rule(*row) for row in rows)

    def __getitem__(self, rule_set: str) -> Rules:
        return replace(
            self, lines=tuple(rule for rule in self.lines if rule.rule_set == rule_set)
        )

    def scoped(self, tenant: str | None = None, year: str | None = None) -> Rules:
        """Return a copy that reads each row's tenant and fiscal year from the given columns."""
        return replace(self, tenant=tenant, year=year)

    def traced(self, trace_col: str) -> Rules:
        """Return a copy that appends a rule's number to the array column ``trace_col`` when the rule sets a field."""
        return replace(self, trace=trace_col)

    def assign(
        self,
        df: DataFrame,
        name: str,
        value: ColumnOrName,
        default: Column | str | None = None,
    ) -> DataFrame:
        """Set column ``name`` to the outcome of the first rule that matches ``value``, or ``default`` if none does."""
        return self._noted(df, value).withColumn(name, self.first(value, default))

    def first(self, value: ColumnOrName, default: Column | str | None = None) -> Column:
        """Return the outcome of the first matching rule, or ``default`` if none matches."""
        return self._earliest(self.lines, column(value), default)

    def last(self, value: ColumnOrName, default: Column | str | None = None) -> Column:
        """Return the outcome of the last matching rule, or ``default`` if none matches."""
        return self._earliest(self.lines[::-1], column(value), default)

    def map(self, value: ColumnOrName) -> Column:
        """Replace the value with the outcome of the first matching rule, if any. Mappings are not transitive."""
        value = column(value)
        return self.first(value, default=value)

    def fits(self, value: ColumnOrName) -> Column:
        """Return a boolean column indicating whether any rule matches."""
        return self.first(value).isNotNull()

    def apply_in_order(self, df: DataFrame, match_col: str) -> DataFrame:
        """Apply the rules that match ``match_col`` sequentially, so each rule sees the updates of earlier ones.

        Each rule updates its ``set_field``, or ``match_col`` if it has none. Rules whose target column is missing
        from ``df`` are skipped.
        """
        input_cols = df.columns
        updated_cols = set()
        for rule in filter(self._can_fit, self.lines):
            target_col = rule.set_field or match_col
            if target_col in input_cols:
                df = replace(self, lines=(rule,)).assign(
                    df, target_col, match_col, F.col(target_col)
                )
                updated_cols.add(target_col)
        return block_filter_pushdown(df, sorted(updated_cols))

    def _noted(self, df: DataFrame, value: ColumnOrName) -> DataFrame:
        if self.trace is None:
            return df
        trace_rules = [rule._replace(outcome=str(rule.rule_no)) for rule in self.lines]
        matched_rule_no = self._earliest(trace_rules, column(value), None).cast(
            "bigint"
        )
        return df.withColumn(self.trace, F.array_append(self.trace, matched_rule_no))

    def _can_fit(self, rule: Rule) -> bool:
        return (rule.tenant is None or bool(self.tenant)) and (
            rule.from_year is None or bool(self.year)
        )

    def _earliest(
        self, rules: Sequence[Rule], value: Column, default: Column | str | None
    ) -> Column:
        groups = groupby(filter(self._can_fit, rules), key=_rule_group_key)
        return F.coalesce(
            *[self._outcome(list(group), value) for _, group in groups],
            F.lit(default).cast("string"),
        )

    def _outcome(self, rules: Sequence[Rule], value: Column) -> Column:
        """Return the first matching outcome among consecutive rules that share a group key."""
        kind, tenant, from_year = _rule_group_key(rules[0])
        if kind == _WHOLE_TENANT:
            outcome = _map_lookup(
                F.col(self.tenant),
                {rule.tenant: rule.outcome for rule in reversed(rules)},
            )
        else:
            outcome = _matched_outcome(rules, value)
        if tenant is not None:
            outcome = F.when(F.col(self.tenant) == tenant, outcome)
        if from_year is not None:
            outcome = F.when(F.col(self.year) >= from_year, outcome)
        return outcome


def _rule_group_key(rule: Rule) -> tuple[str, str | None, int | None]:
    """Return the match kind, tenant and year that consecutive rules must share to be combined into one lookup."""
    if rule.match_kind == "any" and rule.tenant is not None:
        return _WHOLE_TENANT, None, rule.from_year
    return rule.match_kind, rule.tenant, rule.from_year


def _matched_outcome(rules: Sequence[Rule], value: Column) -> Column:
    match rules[0].match_kind:
        case "any":
            return F.lit(rules[0].outcome)
        case "equals":
            return _map_lookup(
                value, {rule.match_text: rule.outcome for rule in reversed(rules)}
            )
        case "caseless":
            return _map_lookup(
                F.lower(value),
                {rule.match_text.lower(): rule.outcome for rule in reversed(rules)},
            )
        case "contains":
            lowered = F.lower(value)
            return F.coalesce(
                *[
                    F.when(lowered.contains(rule.match_text.lower()), rule.outcome)
                    for rule in rules
                ]
            )
    raise ValueError(
        f"rule {rules[0].rule_no} has the unknown match_kind {rules[0].match_kind!r}"
    )


def _map_lookup(value: Column, outcomes: Mapping[str, str]) -> Column:
    """Look up the value in a constant map.

    A CASE expression with one branch per rule would quickly make the whole-stage codegen method too large
    for the JVM to compile, and the entire stage would run interpreted.
    """
    if len(outcomes) == 1:
        [(key, outcome)] = outcomes.items()
        return F.when(value == key, outcome)
    return F.from_json(F.lit(json.dumps(outcomes)), "map<string, string>")[value]
