"""Derived founder features as column expressions. Division uses ``try_divide``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retainlab.functions.scales import RATING_B, UNHAPPY_SATISFACTION, YES_NO, lookup

TENURE_EPS = 1e-6


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_at_founding(age="founder_age", years="years_since_founding") -> Column:
    """Founder age minus years since founding."""
    return (_c(age) - _c(years)).cast("double")


def tenure_ratio(tenure="years_with_startup", years="years_since_founding", eps=TENURE_EPS) -> Column:
    """Tenure over years since founding plus a small epsilon (0 years gives tenure x 1e6)."""
    return F.try_divide(_c(tenure).cast("double"), _c(years) + F.lit(eps))


def unhappy_overtime(overtime="working_overtime", satisfaction="venture_satisfaction") -> Column:
    """1 for overtime exactly 'Yes' (else 0) times the satisfaction weight (null if unlisted)."""
    o = F.when(_c(overtime) == "Yes", F.lit(1.0)).otherwise(F.lit(0.0))
    return o * lookup(satisfaction, UNHAPPY_SATISFACTION)


def start_age(age="founder_age", tenure="years_with_startup") -> Column:
    """Age when the founder joined: founder age minus tenure."""
    return _c(age) - _c(tenure)


def log1p_safe(c: Column | str) -> Column:
    """ln(1 + x), null at or below -1."""
    x = _c(c)
    return F.when(x > -1, F.log1p(x))


def revenue_efficiency(revenue="monthly_revenue_generated", years="years_since_founding") -> Column:
    """ln(1 + revenue) / (years + 1); null where undefined."""
    return F.try_divide(log1p_safe(revenue), _c(years) + F.lit(1.0))


def satisfaction_score(satisfaction="venture_satisfaction") -> Column:
    """Rating scale B of the satisfaction text (null counts as 'Unknown'); unlisted gives null."""
    return lookup(F.coalesce(_c(satisfaction), F.lit("Unknown")), RATING_B).cast("double")


def yes_no(c: Column | str, default=None) -> Column:
    """'No' 0, 'Yes' 1, other text ``default`` (null if None)."""
    return lookup(c, YES_NO, default).cast("int")


def burnout_index(overtime="working_overtime", satisfaction="venture_satisfaction") -> Column:
    """0/1 overtime over (satisfaction score + 1)."""
    return F.try_divide(yes_no(overtime).cast("double"), satisfaction_score(satisfaction) + F.lit(1.0))
