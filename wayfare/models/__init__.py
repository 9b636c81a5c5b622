"""Deterministic forecasting, prediction and clustering models, fitted with Spark aggregations."""

from datetime import datetime

# Default train/test split for backtests: train on data before the cutoff and evaluate on the rest.
BACKTEST_CUTOFF = datetime(2024, 3, 4)


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging, so its result is unreliable."""
