"""Model fitting and iterative jobs. Row-level work runs in Spark; the driver collects only fixed-size aggregates."""
