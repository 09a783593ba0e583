"""Column -> Column building blocks: parsing, feature formulas and display text."""

from homescope.functions.features import (
    INT_FEATURES,
    LEAK_FREE_FEATURES,
    MODEL_FEATURES,
    SIZE_EDGES,
    SIZE_LABELS,
)
from homescope.functions.parsing import (
    NUMERIC_PATTERN,
    WHOLE_PATTERN,
    coerce_numeric,
    finite,
    parse_currency,
    parse_days,
)

__all__ = [
    "INT_FEATURES", "LEAK_FREE_FEATURES", "MODEL_FEATURES", "SIZE_EDGES", "SIZE_LABELS",
    "NUMERIC_PATTERN", "WHOLE_PATTERN", "coerce_numeric", "finite", "parse_currency",
    "parse_days",
]
