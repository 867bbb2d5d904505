"""Reference codes and defaults shared by all jobs."""

from datetime import date

# Default period-close date.
CLOSE_DATE = date(2024, 12, 31)

# Accounts with this prefix are revenue. All others, including balance-sheet accounts, are treated as expense.
REVENUE_PREFIX = "4"

# Defaults for postings with a missing company or currency.
DEFAULT_COMPANY = "1000"
DEFAULT_CURRENCY = "INR"

# Consolidated companies and the group reporting currency.
GROUP_COMPANIES = ("1000", "2140", "2170", "3310", "5260")
GROUP_CURRENCY = "INR"

# Document types and their descriptions.
DOC_TYPES = {
    "SA": "GL Transfer",
    "DR": "Customer Invoice",
    "KR": "Vendor Invoice",
    "AB": "Asset Posting",
}

# Values of a posting's clearing flag.
CLEARED = "Y"
UNCLEARED = "N"

# Invoice statuses.
OPEN = "OPEN"
PAID = "PAID"
OVERDUE = "OVERDUE"

# Change type that marks an invoice as deleted in the CDC feed.
DELETE = "D"

# Ageing buckets in ascending order (column name to display label), and inclusive upper bounds of the middle two.
AGEING_BUCKETS = {
    "current": "Current",
    "days_1_30": "1–30 Days",
    "days_31_60": "31–60 Days",
    "over_60": ">60 Days",
}
AGEING_EDGES = (30, 60)

# Collection target for a profit centre, as a percentage of its billed amount.
COLLECTION_TARGET_PCT = 80.0

# Month labels in calendar order.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
