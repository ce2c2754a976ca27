"""Lookup scales for ratings, stage, yes/no answers and ordinal level lists.

These values define the encodings and must stay exactly as written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale A (default 0): Unknown 0; Low, Poor 1; Below Average 2;
# Fair, Medium, Average 3; Good, High 4; Very High, Excellent 5.
RATING_A = {
    "Unknown": 0,
    "Low": 1, "Poor": 1,
    "Below Average": 2,
    "Fair": 3, "Medium": 3, "Average": 3,
    "Good": 4, "High": 4,
    "Very High": 5, "Excellent": 5,
}
RATING_A_DEFAULT = 0

# Rating scale B (default 2): Low, Poor 0; Below Average 1; Unknown, Fair, Medium, Average 2;
# Good, High 3; Very High, Excellent 4.
RATING_B = {
    "Low": 0, "Poor": 0,
    "Below Average": 1,
    "Unknown": 2, "Fair": 2, "Medium": 2, "Average": 2,
    "Good": 3, "High": 3,
    "Very High": 4, "Excellent": 4,
}
RATING_B_DEFAULT = 2

# Startup stage codes (default 1): Entry 1; Mid 2; Senior, Growth 3; Established 4.
STAGE = {"Entry": 1, "Mid": 2, "Senior": 3, "Growth": 3, "Established": 4}
STAGE_DEFAULT = 1

# Yes/no answers.
YES_NO = {"No": 0, "Yes": 1}

# Label codes: Left is the positive class.
LABEL_CODES = {"Stayed": 0, "Left": 1}
POSITIVE_LABEL = "Left"
NEGATIVE_LABEL = "Stayed"

# Satisfaction weight of the overtime-unhappiness feature: Low 1, Medium 0.5, High 0, Very High 0.
UNHAPPY_SATISFACTION = {"Low": 1.0, "Medium": 0.5, "High": 0.0, "Very High": 0.0}

# Ordered level lists of the five rating columns; a null is first replaced by "Missing".
ORDINAL_LEVELS = {
    "work_life_balance_rating": ["Poor", "Fair", "Good", "Excellent", "Missing"],
    "venture_satisfaction": ["Low", "Medium", "High", "Very High", "Missing"],
    "startup_performance_rating": ["Below Average", "Low", "Average", "High", "Excellent"],
    "startup_reputation": ["Low", "Moderate", "High", "Excellent"],
    "founder_visibility": ["Low", "Medium", "High", "Very High"],
}
ORDINAL_MISSING = "Missing"
ORDINAL_UNLISTED = -1


def lookup(c: Column | str, mapping: Mapping[str, float | int], default=None) -> Column:
    """Exact-match dictionary lookup; unlisted or null keys give ``default`` (null if None)."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), col)
    if default is None:
        return found
    return F.coalesce(found, F.lit(default))


def list_position(c: Column | str, levels: Sequence[str], missing: str | None = ORDINAL_MISSING,
                  unlisted: int = ORDINAL_UNLISTED) -> Column:
    """0-based position of the value in ``levels``; a null is read as ``missing`` first."""
    col = F.col(c) if isinstance(c, str) else c
    if missing is not None:
        col = F.coalesce(col, F.lit(missing))
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(F.lit(unlisted))


def label_code(c: Column | str = "retention_status") -> Column:
    """1 for exactly 'Left', 0 for exactly 'Stayed', otherwise null."""
    return lookup(c, LABEL_CODES).cast("int")


def label_text(c: Column | str) -> Column:
    """'Left' for 1, 'Stayed' for 0, otherwise null."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col == 1, F.lit(POSITIVE_LABEL))
            .when(col == 0, F.lit(NEGATIVE_LABEL)))
