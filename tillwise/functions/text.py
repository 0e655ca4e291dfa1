"""String key normalization. Case folding is ASCII-only, so keys are stable across locales and Unicode versions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for missing values and subtotals.
UNKNOWN = "unknown"
ALL = "all"


def email_key(column: str) -> Column:
    """Trim and lowercase an email address."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def normalize_state(column: str) -> Column:
    """Trim and uppercase a state code, returning ``unknown`` if it is null or blank."""
    state_code = F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)
    return F.when(F.trim(column) != "", state_code).otherwise(UNKNOWN)
