"""The six status policies the reports use to call a response a success or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLICIES = ("standard", "below_300", "health", "server", "replay", "forbidden")


def status_flags(status: Column, policy: str) -> tuple[Column, Column]:
    """(success, error) columns for ``status`` under ``policy``; bounds are inclusive."""
    if policy == "standard":
        ok = status.between(200, 399)
        return ok, ~ok
    if policy == "below_300":
        ok = status.between(1, 299)
        return ok, ~ok
    if policy == "health":
        return status <= 400, status >= 400
    if policy == "server":
        return status < 500, status >= 500
    if policy == "replay":
        return status < 400, status >= 400
    if policy == "forbidden":
        return status != 403, status == 403
    raise ValueError(f"unknown status policy {policy!r}; expected one of {POLICIES}")


def request_error(status: Column) -> Column:
    """Error flag of the ingest grammar: status below 200 or at least 400."""
    return (status < 200) | (status >= 400)


def below_300_error(status: Column) -> Column:
    """Error under the below-300 policy; a missing status is an error too."""
    return F.coalesce(~status.between(1, 299), F.lit(True))
