"""Service-level (SLA) verdicts.

A ticket's target comes from its priority, matched exactly and case-sensitively.
A ticket is Within SLA when its resolution hours are at most the target. When a
target exists but the hours are missing (the ticket is still open) or larger, it
is Breached SLA: open tickets count as breaches however young they are. Without
a target (NULL or any unlisted priority) the verdict is Unknown, which is not a
breach but still counts in rate denominators.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution targets in hours, inclusive, by exact priority text.
DEFAULT_SLA_POLICY: dict[str, int] = {"Critical": 4, "High": 8, "Medium": 24, "Low": 48}

WITHIN = "Within SLA"
BREACHED = "Breached SLA"
UNKNOWN = "Unknown"

# The priorities and issue categories a well-formed ticket carries.
PRIORITIES = ("Low", "Medium", "High", "Critical")
CATEGORIES = (
    "Login Issues",
    "Performance",
    "Billing",
    "Security",
    "API Integration",
    "Database",
    "Networking",
    "Storage",
)
STATUSES = ("New", "In Progress", "Resolved", "Closed", "Escalated")
RESOLVED_STATUSES = ("Resolved", "Closed")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def target_hours(priority: Column | str, policy: Mapping[str, int] | None = None) -> Column:
    """Target hours for a priority under a fixed policy; NULL without a target."""
    policy = DEFAULT_SLA_POLICY if policy is None else policy
    p = _col(priority)
    expr = None
    for name, hours in policy.items():
        expr = (F.when(p == F.lit(name), F.lit(int(hours))) if expr is None
                else expr.when(p == F.lit(name), F.lit(int(hours))))
    return F.lit(None).cast("int") if expr is None else expr


def verdict(hours: Column | str, target: Column | str) -> Column:
    """SLA verdict from resolution hours and a (possibly NULL) target."""
    h, t = _col(hours), _col(target)
    return (F.when(t.isNull(), F.lit(UNKNOWN))
            .when(h <= t, F.lit(WITHIN))
            .otherwise(F.lit(BREACHED)))


def sla_status(priority: Column | str, hours: Column | str,
               policy: Mapping[str, int] | None = None) -> Column:
    """SLA verdict for a ticket under a fixed policy (the default targets when omitted)."""
    return verdict(hours, target_hours(priority, policy))


def is_breached(status: Column | str = "sla_status") -> Column:
    return _col(status) == F.lit(BREACHED)


def is_within(status: Column | str = "sla_status") -> Column:
    return _col(status) == F.lit(WITHIN)
