"""Shipment demand planning on Spark: forecasts, delivery-speed mixes, demand plans and carrier reports."""

from dockcast.session import build_session
from dockcast.settings import DEFAULT_RUN, RunSettings

__all__ = ["DEFAULT_RUN", "RunSettings", "build_session"]
