"""Run configuration shared by the panel, model and forecast operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Competition metric constants: gamma weighs the forecast volume, lam the
# bias term, eps guards the division; the baseline normalises the score.
RWMAPE_GAMMA = 0.8
RWMAPE_LAMBDA = 0.2
RWMAPE_EPS = 1e-9
BASELINE_GROUP_RWMAPE = 0.8775865632406377


@dataclass(frozen=True)
class ForecastConfig:
    """Calendar, backtest and feature settings of a forecast run."""

    history_start: dt.date = dt.date(2022, 1, 1)
    history_end: dt.date = dt.date(2024, 10, 1)
    forecast_start: dt.date = dt.date(2024, 11, 1)
    horizon: int = 12
    folds: int = 3
    val_months: int = 1
    gap_months: int = 0
    lags: tuple[int, ...] = (1, 2, 3, 6, 12)
    windows: tuple[int, ...] = (3, 6, 12)
    seed: int = 42
    refit_seed: int = 999
    # Boosting rounds used when a member is trained without early-stopping
    # history (the preset caps of the two levels).
    product_round_cap: int = 2000
    category_round_cap: int = 1500
    patience: int = 50
    # "weighted": members count by their inverse backtest score; "mean": all alike.
    blending: str = "weighted"
    # Independent fits submitted side by side (fold × member).
    parallel_fits: int = 8

    @property
    def horizon_end(self) -> dt.date:
        y, m = divmod(self.forecast_start.month - 1 + self.horizon - 1, 12)
        return dt.date(self.forecast_start.year + y, m + 1, 1)

    @property
    def history_months(self) -> int:
        return (
            (self.history_end.year - self.history_start.year) * 12
            + self.history_end.month
            - self.history_start.month
            + 1
        )


DEFAULT_CONFIG = ForecastConfig()
