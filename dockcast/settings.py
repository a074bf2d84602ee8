"""Settings for a planning run. Jobs use ``run_date`` as the current date and never read the system clock."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from dockcast.horizon import (
    validate_horizon,
    demand_days,
    report_days,
    sample_days,
    sample_week,
)

# Maps stored group names to the delivery-speed labels used by the routing system.
GROUP_LABELS = {
    "PREMIUM-SAME": "SAME",
    "PREMIUM-NEXT": "PREMIUM",
    "STANDARD": "STANDARD",
    "ECONOMY": "ECONOMY",
    "PREMIUM-TWO": "PREMIUM-TWO",
}

Groups = Sequence[str | None]


@dataclass(frozen=True, kw_only=True)
class RunSettings:
    """Parameters of a single planning run.

    Attributes:
        run_date: The logical date of the run.
        title: The name under which the routing system stores the run's results.
        warehouse: The warehouse whose shipment history provides the mix for single-mix jobs.
        entity: The legal entity whose shipments are included in that mix.
        horizon_days: Number of days to plan after the run date.
        start_date: First day of the carrier report. Defaults to the run date.
        metric: The forecast metric that counts packages.
        scenario: The routing scenario to report on.
        baseline: The routing scenario to compare against.
        group_types: The grouping schemes of the option dimension to plan by.
        labels: Mapping from stored group name to delivery-speed label. Unmapped names go to the null group.
        units_per_package: Conversion factor from packages to units.
        key_separator: Separator between shipment id and package id in a package key. If empty,
            (1, 23) and (12, 3) collide and count as one package; ":" avoids the collision.
    """

    run_date: date
    title: str
    warehouse: str
    entity: int
    horizon_days: int = 3
    start_date: date | None = None
    metric: str = "shipments"
    scenario: str = "scenario"
    baseline: str = "baseline"
    group_types: str | Sequence[str] = ("outbound",)
    labels: Mapping[str, str] = field(default_factory=GROUP_LABELS.copy)
    units_per_package: float = 1.0
    key_separator: str = ""

    def __post_init__(self) -> None:
        validate_horizon(self.horizon_days)

    @property
    def horizon(self) -> dict[str, date | int]:
        """The run date and horizon as keyword arguments for operators."""
        return {"run_date": self.run_date, "horizon_days": self.horizon_days}

    @property
    def demand_days(self) -> list[date]:
        """The dates to plan demand for."""
        return demand_days(self.run_date, self.horizon_days)

    @property
    def report_days(self) -> list[date]:
        """The dates that appear as columns in the carrier report."""
        return report_days(self.start_date or self.run_date, self.horizon_days)

    @property
    def sample_week(self) -> list[date]:
        """The seven historical dates used to estimate the mix for the demand days."""
        return sample_week(self.run_date)

    @property
    def sample_days(self) -> list[date]:
        """The dates in the sample week required for this horizon."""
        return sample_days(self.run_date, self.horizon_days)

    @property
    def groups(self) -> Groups:
        """All delivery-speed groups: the distinct labels followed by the null group."""
        return (*dict.fromkeys(self.labels.values()), None)

    def as_text(self) -> dict[str, str]:
        """Serialize the settings to strings for the routing system, title first. Collections are JSON-encoded."""
        settings = (
            {"title": self.title}
            | asdict(self)
            | {"start_date": self.start_date or self.run_date}
        )
        return {
            name: (
                json.dumps(value)
                if isinstance(value, dict | list | tuple)
                else str(value)
            )
            for name, value in settings.items()
        }


# Default for jobs called without settings. Matches the example in the README.
DEFAULT_RUN = RunSettings(
    run_date=date(2024, 1, 19), title="run-a", warehouse="WH0", entity=1
)
