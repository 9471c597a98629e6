"""Reference SQL for the queries, in DuckDB's dialect, as an independent statement of their rules.

Each ``<query>.sql`` file states what one query returns over the tables
registered as views under their own names (``support_tickets``,
``customer_accounts``, ``sla_policy``, ``ticket_activity``). Files may use the shared common table
expressions ``judged`` (processed rows without the per-customer figures),
``processed`` (all sixteen processed columns), ``raw_derived`` (every raw
row with its per-ticket columns and target), ``current_versions`` (the newest
landed version of every ticket) and ``standard_tickets`` (those under one
spelling); :func:`reference_sql` puts them in front.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"judged": "_judged", "processed": "_processed", "raw_derived": "_raw_derived",
           "current_versions": "_current_versions", "standard_tickets": "standardize_tickets"}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def names() -> list[str]:
    """Queries that have reference SQL."""
    found = [p.name[:-4] for p in resources.files(__name__).iterdir()
             if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(found)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``, shared expressions included."""
    return compose(_read(name))


def compose(body: str) -> str:
    """``body`` (which may use the shared expressions) as complete DuckDB SQL."""
    body = body.strip().rstrip(";")
    shared = ",\n".join(f"{cte} AS (\n{_read(file)}\n)" for cte, file in _SHARED.items())
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
