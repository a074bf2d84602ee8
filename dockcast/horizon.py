"""Date ranges for a planning run, as Python dates so that filters can be pushed down to the table scan."""

from datetime import date, timedelta


def validate_horizon(horizon_days: int) -> None:
    """Raise ``ValueError`` if the horizon is negative."""
    if horizon_days < 0:
        raise ValueError(f"horizon_days must not be negative, got {horizon_days}")


def report_days(start_date: date, horizon_days: int) -> list[date]:
    """Return the ``horizon_days`` consecutive dates covered by a carrier report."""
    validate_horizon(horizon_days)
    return [start_date + timedelta(days=offset) for offset in range(horizon_days)]


def demand_days(run_date: date, horizon_days: int) -> list[date]:
    """Return the run date and the following ``horizon_days`` dates, one day more than the report covers."""
    validate_horizon(horizon_days)
    return report_days(run_date, horizon_days + 1)


def sample_week(run_date: date) -> list[date]:
    """Return Monday to Sunday of the last full calendar week before the run date."""
    this_monday = run_date - timedelta(days=run_date.weekday())
    return report_days(this_monday - timedelta(weeks=1), 7)


def sample_days(run_date: date, horizon_days: int) -> list[date]:
    """Return the dates in the sample week whose weekday occurs among the demand days."""
    weekdays = {day.weekday() for day in demand_days(run_date, horizon_days)}
    return [day for day in sample_week(run_date) if day.weekday() in weekdays]
