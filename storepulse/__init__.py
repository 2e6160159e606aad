"""storepulse: store-performance analytics as Spark DataFrame operators.

Landed dashboard captures are cleaned, reconciled and scored against each
store's previous snapshot; the stored history feeds dashboards, rankings,
trends, period reports and monthly manager leaderboards.
"""

__version__ = "0.1.0"
