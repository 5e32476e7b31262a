"""When a stream looks for new input."""

from __future__ import annotations

POLLING = "6000 seconds"


def timing(every: str | None) -> dict:
    """Trigger options: look again after ``every`` (such as :data:`POLLING`), or
    take what is there and stop."""
    return {"processingTime": every} if every else {"availableNow": True}
