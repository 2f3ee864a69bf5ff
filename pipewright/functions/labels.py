"""Bracket, band, routing and stage-order labels. NULL in gives NULL out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipewright import config


def _ladder(c: Column, steps, top: str, inclusive: bool) -> Column:
    expr = None
    for bound, label in steps:
        test = (c <= bound) if inclusive else (c < bound)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.when(c.isNotNull(), top)


def size_bracket(employee_count: Column) -> Column:
    """Company size bracket; upper bounds inclusive."""
    return _ladder(employee_count, config.SIZE_BRACKETS, config.SIZE_BRACKET_TOP, inclusive=True)


def deal_size_bracket(arr_value: Column) -> Column:
    """Deal size bracket by ARR; upper bounds exclusive."""
    return _ladder(arr_value, config.DEAL_BRACKETS, config.DEAL_BRACKET_TOP, inclusive=False)


def icp_band(icp_score: Column) -> Column:
    """Fit-score band; upper bounds exclusive. Out-of-range scores band by the same tests."""
    return _ladder(icp_score, config.ICP_BANDS, config.ICP_BAND_TOP, inclusive=False)


def routing(score: Column) -> Column:
    """Lead routing from an unrounded score; NULL for a NULL score."""
    expr = None
    for bound, label in config.ROUTING:
        expr = F.when(score >= bound, label) if expr is None else expr.when(score >= bound, label)
    return expr.when(score.isNotNull(), config.ROUTE_DISQUALIFY)


def stage_position(stage: Column) -> Column:
    """1 to 6 in funnel order for the six exact stage names; NULL for any other text."""
    pos = F.array_position(F.array(*[F.lit(s) for s in config.STAGES]), stage)
    return F.nullif(pos, F.lit(0)).cast("int")


def is_won(stage: Column) -> Column:
    return stage == F.lit(config.WON)


def is_lost(stage: Column) -> Column:
    return stage == F.lit(config.LOST)


def is_closed_stage(stage: Column) -> Column:
    """Stage is exactly one of the two closed names."""
    return stage.isin(config.WON, config.LOST)


def is_open_stage(stage: Column) -> Column:
    """Stage is exactly one of the four open names."""
    return stage.isin(*config.OPEN_STAGES)


def has_close_date(close_date: Column) -> Column:
    return close_date.isNotNull()
