"""The silver cleaning of one raw table, as fit-then-apply.

Order matters and follows the cleaning rules: repeats are removed first, fills
are learned from the de-duplicated raw values (so a median may still be a
placeholder, which a later step turns into NULL), then types, whitespace,
placeholders and invalid amounts are fixed and the derived features added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendsight import config
from lendsight.operators import cleaning
from lendsight.operators.features import DERIVATIONS


@dataclass
class SilverModel:
    """Everything cleaning learned from one raw table; reusable on new rows."""

    table: str
    fill: cleaning.FillPlan
    raw_rows: int | None = None

    @property
    def rules(self) -> config.CleaningRules:
        return config.CLEANING_RULES[self.table]


def fit_silver(deduped: DataFrame, table: str) -> SilverModel:
    rules = config.CLEANING_RULES[table]
    plan = cleaning.fit_fill_plan(deduped, keys=rules.keys)
    cleaning.check_required_columns(plan, rules.required, table)
    return SilverModel(table=table, fill=plan)


def filled(deduped: DataFrame, model: SilverModel) -> DataFrame:
    """The table after both fill passes and the sparse drop.

    Once the first pass has filled every non-key column below the threshold and
    dropped every one at or above it, only keys can still hold NULLs, and keys
    are exempt from the second pass, so it has nothing left to do and is not
    run as a separate job here (``cleaning.impute_remaining`` runs it
    standalone).
    """
    return cleaning.apply_fill_plan(deduped, model.fill)


def fix_values(df: DataFrame, table: str) -> DataFrame:
    """Types, whitespace, placeholders and invalid amounts, then derived features."""
    rules = config.CLEANING_RULES[table]
    out = cleaning.cast_counts(df, rules.count_columns)
    if rules.normalize_text:
        out = cleaning.normalize_whitespace(out)
    out = cleaning.null_placeholder_offsets(out, rules.offset_columns)
    out = cleaning.null_negative_amounts(out, rules.non_negative_amounts)
    out = cleaning.null_placeholder_amounts(out, rules.placeholder_amounts)
    derive = DERIVATIONS.get(table)
    return derive(out) if derive else out


def apply_silver(deduped: DataFrame, model: SilverModel) -> DataFrame:
    return fix_values(filled(deduped, model), model.table)


def clean_table(raw: DataFrame, table: str) -> tuple[DataFrame, SilverModel]:
    """Fit and apply the cleaning of one raw table; returns the lazy silver
    table and what was learned."""
    deduped = cleaning.drop_duplicate_rows(raw)
    model = fit_silver(deduped, table)
    return apply_silver(deduped, model), model
