"""Run parameters of the weekly labor report.

Everything that the report treats as a business rule (which sites report, which
customers and items are excluded, cost multipliers, the report window and the goal
policy per fiscal year) lives in one frozen object, so a job never reads the clock
and every rule can be changed without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from sitekpi.functions.dates import last_closed_week_start_py

# The five reporting sites.
DEFAULT_SITES = ("JA", "LX", "ML", "SP", "WA")

# Paid-time-off multipliers applied to raw labor cost, per site.
DEFAULT_PTO_FACTORS = {"LX": 1.08, "WA": 1.11, "JA": 1.09, "ML": 1.10, "SP": 1.06}

# Fully loaded labor cost = PTO-adjusted cost times this multiplier.
DEFAULT_LOADED_MULTIPLIER = 1.45

# Internal pseudo-customers whose sales are not real shipments.
DEFAULT_EXCLUDED_CUSTOMERS = ("INVENTORY ADJUSTMENTS", "CROSS DOCK - TRANSIT")

# Transfer items that never count as outbound cases: commodities, then item class.
DEFAULT_EXCLUDED_COMMODITIES = ("SUPPLIES/SEL", "SUPPLY", "GMP", "HERBS")
DEFAULT_EXCLUDED_CLASSES = ("OG",)

# Output label of each site code; SP is reported as HA.
DEFAULT_SITE_LABELS = {"SP": "HA"}

# Site order of the per-site columns of the wide weekly transfer table.
DEFAULT_TRANSFER_COLUMNS = ("SP", "JA", "ML", "LX", "WA")

# The network subtotal pseudo-site.
TOTAL = "TOTAL"

# Goal policy per fiscal year: "plan" reads the goal files, "prior_year" uses the
# same fiscal week's actual costs of the year before; other years get no goals.
DEFAULT_GOAL_POLICY = {2025: "plan", 2026: "prior_year"}

# First week of the report history.
DEFAULT_REPORT_START = dt.date(2024, 12, 29)

# Week the legacy chain leaves out of its KPI table.
DEFAULT_LEGACY_EXCLUDED_WEEKS = (dt.date(2025, 12, 28),)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one weekly run."""

    as_of: dt.date = dt.date(2026, 1, 21)
    report_start: dt.date = DEFAULT_REPORT_START
    sites: tuple[str, ...] = DEFAULT_SITES
    excluded_customers: tuple[str, ...] = DEFAULT_EXCLUDED_CUSTOMERS
    excluded_commodities: tuple[str, ...] = DEFAULT_EXCLUDED_COMMODITIES
    excluded_classes: tuple[str, ...] = DEFAULT_EXCLUDED_CLASSES
    pto_factors: dict = field(default_factory=lambda: dict(DEFAULT_PTO_FACTORS))
    loaded_multiplier: float = DEFAULT_LOADED_MULTIPLIER
    site_labels: dict = field(default_factory=lambda: dict(DEFAULT_SITE_LABELS))
    transfer_columns: tuple[str, ...] = DEFAULT_TRANSFER_COLUMNS
    goal_policy: dict = field(default_factory=lambda: dict(DEFAULT_GOAL_POLICY))
    legacy_excluded_weeks: tuple[dt.date, ...] = DEFAULT_LEGACY_EXCLUDED_WEEKS
    decimals: int = 6
    # Count outbound transfer cases into all_cases (otherwise they are attached but not counted).
    include_transfers: bool = False

    @property
    def last_closed_week(self) -> dt.date:
        """Start of the last complete Sunday-to-Saturday week before ``as_of``."""
        return last_closed_week_start_py(self.as_of)

    @property
    def window_end_excl(self) -> dt.date:
        """First day after the last closed week."""
        return self.last_closed_week + dt.timedelta(days=7)

    def with_(self, **changes) -> ReportConfig:
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
