"""Business labels for the RFM and churn marts: segments and risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names published in the marts.
CHAMPION = "Campiao"
LOYAL = "Cliente Fiel"
RECENT = "Cliente Recente"
AT_RISK = "Em Risco"
LOST = "Perdido"
POTENTIAL = "Potencial"
# Report label for customers without a segment.
NO_SEGMENT = "none"

# One row per recency score and one column per frequency score, both from 1 to 5.
SEGMENT_GRID = (
    (LOST, LOST, AT_RISK, AT_RISK, AT_RISK),
    (LOST, LOST, AT_RISK, AT_RISK, AT_RISK),
    (POTENTIAL, POTENTIAL, LOYAL, LOYAL, LOYAL),
    (RECENT, RECENT, LOYAL, CHAMPION, CHAMPION),
    (RECENT, RECENT, LOYAL, CHAMPION, CHAMPION),
)
SCORE_LEVELS = len(SEGMENT_GRID)

# Risk band names published in the churn mart, and their inclusive upper probability bounds.
LOW_RISK = "Baixo Risco"
MEDIUM_RISK = "Medio Risco"
HIGH_RISK = "Alto Risco"
RISK_BANDS = {LOW_RISK: 0.3, MEDIUM_RISK: 0.6, HIGH_RISK: 1.0}


def segment(r_score: str, f_score: str) -> Column:
    """Map recency and frequency scores to an RFM segment. The monetary score is not used."""
    segments_sql = ", ".join(f"'{name}'" for row in SEGMENT_GRID for name in row)
    return F.expr(
        f"get(array({segments_sql}), ({r_score} - 1) * {SCORE_LEVELS} + {f_score} - 1)"
    )


def risk_band(probability_col: str) -> Column:
    """Map a churn probability to a risk band. Lower bounds are exclusive, so exactly 0 maps to null."""
    band = F.when(F.col(probability_col) <= 0, F.lit(None))
    for name, upper_bound in RISK_BANDS.items():
        band = band.when(F.col(probability_col) <= upper_bound, name)
    return band
