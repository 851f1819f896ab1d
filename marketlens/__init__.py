"""Route-market analytics on Spark for monthly origin–destination air-traffic data.

The package turns the published monthly traffic extract into a typed, keyed table at
the monthly directional route × company grain, classifies it into an analysis universe
using historical evidence, and answers market questions (totals, shares, concentration,
year-over-year comparisons, catalogues of markets, airport dimension, audits and gates)
with Spark DataFrames.
"""

__all__ = ["schema", "session"]
