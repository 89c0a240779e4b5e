"""Default business settings. Jobs accept them as parameters."""

from datetime import date
from decimal import Decimal

# Amounts are recorded in GBP and scored in EUR. The fallback applies if no valid rate was fetched.
SCORING_CURRENCY = "EUR"
FALLBACK_RATE = Decimal("1.16")

# Reporting year: product reports start on its first day, and recency is measured as of its last.
YEAR_START = date(2011, 1, 1)
MID_YEAR = date(2011, 7, 1)
YEAR_END = date(2011, 12, 31)

# Customers inactive for more than this many days are considered lapsed.
LAPSE_DAYS = 120

# Train/test split date: models are trained on earlier orders and evaluated on later ones.
PREDICTION_CUTOFF = date(2011, 9, 1)

# Customers with this tag are excluded from win-back lists and audiences.
OPT_OUT_TAG = "Do not contact"
