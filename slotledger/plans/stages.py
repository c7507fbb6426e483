"""Stage dependencies and failure propagation for the daily run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from slotledger.models.release import BRIDGE, ENGAGEMENT, FACT, MONTHLY_RATES, QUEUE
from slotledger.review.audit import AUDIT_TRAIL

STAGING = ("stg_patients", "stg_doctors", "stg_appointments", "stg_billing")

STAGE_DEPENDENCIES = {
    **dict.fromkeys(STAGING, ()),
    FACT: STAGING,
    **dict.fromkeys((MONTHLY_RATES, ENGAGEMENT, QUEUE), (FACT,)),
    **dict.fromkeys((BRIDGE, AUDIT_TRAIL), (QUEUE,)),
}

# The bridge only explains the rates and has no downstream stages, so it can be a day stale.
NON_BLOCKING_STAGES = (BRIDGE,)

FAILED = "failed"
SKIPPED = "skipped"
UNAFFECTED = "unaffected"

_log = logging.getLogger(__name__)


@dataclass
class StageRunner:
    """Runs stages and tracks their failures for a single pipeline attempt.

    Attributes:
        on_start: called with each stage's name as it starts; an exception fails that stage.
        failures: the error message for each failed stage.
    """

    on_start: Callable[[str], object] = _log.info
    failures: dict[str, str] = field(default_factory=dict)

    def attempt(self, stage: str, action: Callable[[], object]) -> None:
        """Run the stage and record any failure. Skip it if an upstream stage has failed."""
        if self.state(stage) == SKIPPED:
            return
        try:
            self.on_start(stage)
            action()
        except Exception as error:
            _log.exception("%s failed", stage)
            self.failures[stage] = f"{type(error).__name__}: {error}"

    def state(self, stage: str) -> str:
        if stage in self.failures:
            return FAILED
        upstream_ok = all(
            self.state(upstream) == UNAFFECTED for upstream in STAGE_DEPENDENCIES[stage]
        )
        return UNAFFECTED if upstream_ok else SKIPPED

    @property
    def must_halt(self) -> bool:
        return any(stage not in NON_BLOCKING_STAGES for stage in self.failures)

    def describe_failures(self) -> str:
        return "; ".join(
            f"{stage}: {reason}" for stage, reason in sorted(self.failures.items())
        )
