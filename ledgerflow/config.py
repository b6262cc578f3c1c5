"""Tolerances and numeric types shared by every job."""

from decimal import Decimal

from pyspark.sql import types as T

# Zero threshold: route totals, bilateral nets, residual edges and positions must exceed it.
EPS = Decimal("1e-10")
# Largest position move that reconciliation still accepts per account.
RECONCILE_TOL = 1e-8
# Largest change of the summed absolute positions that the magnitude check accepts.
MAGNITUDE_TOL = 1e-6

# A quantity text while its size is compared with the limit.
WIDE_VALUE = T.DecimalType(38, 18)
# Leg quantities: the text's value rounded half up to 12 places.
LEG_QUANTITY = T.DecimalType(28, 12)
# Sums of leg quantities.
LEG_SUM = T.DecimalType(38, 12)

# Upper bound (exclusive) on the absolute value of a numeric quantity text.
QUANTITY_LIMIT = Decimal("1e16")

# Sides of a leg, exact text.
SELL = "SELL"
BUY = "BUY"

# Default number of cycle edges searched when cancelling cycles.
DEFAULT_MAX_CYCLE = 3
# Netted edges above which one product is cancelled in parallel rounds instead of one task.
DEFAULT_GROUP_EDGE_LIMIT = 200_000
# Two-edge paths (sum of in-degree times out-degree) above which a product is cancelled in rounds.
DEFAULT_GROUP_PATH_LIMIT = 20_000_000
