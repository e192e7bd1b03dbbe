"""Study parameters shared by every job.

A churn study looks at a fixed observation period that ends on a cutoff day.
Features are measured over trailing windows that end on the cutoff, survival
probabilities are reported at fixed horizons, and cross-validation, sampling and
weight search are seeded so that a rerun gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one churn study. All jobs take one of these."""

    period_start: dt.date = dt.date(2024, 1, 1)
    cutoff: dt.date = dt.date(2024, 3, 31)
    windows: tuple[int, ...] = (1, 3, 7, 14, 30, 60, 90)
    horizons: tuple[int, ...] = (30, 60, 90)
    top_types: int = 12
    folds: int = 5
    seed: int = 42
    search_sample: int = 120_000
    risk_candidates: int = 700
    prob_candidates: int = 350
    ibs_cap: float = 0.05
    risk_floor: float = 1e-8
    hazard_cap_quantile: float = 0.999
    aft_scale: float = 1.2
    min_duration: float = 1e-5
    # Risk weights in model order cox, rf, aft, h30, h60, h90.
    report_risk_weights: tuple[float, ...] = (0.25, 0.20, 0.25, 0.10, 0.10, 0.10)
    # Probability weights in order cox, rf, aft, horizon classifier.
    report_prob_weights: tuple[float, ...] = (0.25, 0.25, 0.25, 0.25)
    # Options that correct behaviours of the original study; None/False keeps them.
    # Days since the last transfer for a direction with no transfer at all (else 0).
    never_active_days: int | None = None
    # Cutoff balance: the last known balance on or before the cutoff instead of
    # the mean of reports dated exactly on it (0 when there is none).
    carry_forward_balance: bool = False
    # An account censored at or before horizon h: "churn" counts it as not
    # surviving past h (the study's classifiers and Brier scores); "drop" leaves it out.
    censored_before_horizon: str = "churn"
    # A fixed cap for Cox and forest risks instead of the scored batch's quantile.
    fixed_hazard_cap: float | None = None
    # Models see indicators of at most this many profile values, those that most accounts have.
    model_indicators: int = 256
    # Accounts above this count are never broadcast; joins shuffle instead.
    broadcast_key_limit: int = 2_000_000

    @property
    def period_end(self) -> dt.date:
        """First day after the observation period (exclusive end)."""
        return self.cutoff + dt.timedelta(days=1)

    def window_start(self, w: int) -> dt.date:
        """First day of the trailing window of ``w`` days that ends on the cutoff."""
        return self.cutoff - dt.timedelta(days=w - 1)

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)


RISK_MODELS: tuple[str, ...] = ("cox", "rf", "aft", "h30", "h60", "h90")
HAZARD_MODELS: tuple[str, ...] = ("cox", "rf")
CURVE_MODELS: tuple[str, ...] = ("cox", "rf", "aft")

DEFAULT = StudyConfig()
