"""Job settings. Each class provides the defaults for a job keyword argument, which a settings file can override."""

from dataclasses import dataclass
from datetime import date, timedelta

from tillcast.errors import SettingsError

FEATURE_BLOCKS = ("lag_rolling", "calendar", "markdown", "macro", "encoding")

# Output column for each store encoding: label (the store's rank) or target (its mean sales in the train window).
STORE_ENCODINGS = {"label": "store_code", "target": "store_encoded"}


@dataclass(frozen=True)
class SplitSettings:
    """Train and validation end dates, and the fraction of the validation window used for interval calibration."""

    train_end_date: date = date(2011, 12, 31)
    valid_end_date: date = date(2012, 12, 31)
    calibration_share: float = 0.5

    def __post_init__(self):
        if self.valid_end_date < self.train_end_date:
            raise SettingsError("valid_end_date must not be before train_end_date.")
        if not 0 < self.calibration_share <= 1:
            raise SettingsError("calibration_share must be above 0 and at most 1.")

    @property
    def horizon_weeks(self) -> int:
        """The length of the validation window in whole weeks."""
        return (self.valid_end_date - self.train_end_date).days // 7

    @property
    def train_cut(self) -> date:
        """The inclusive training cutoff date, ``horizon_weeks`` weeks before ``valid_end_date``."""
        return self.valid_end_date - timedelta(weeks=self.horizon_weeks)


@dataclass(frozen=True)
class FeatureSettings:
    """The feature blocks to build, the lags and rolling windows in weeks, and the store encoding."""

    blocks: tuple[str, ...] = FEATURE_BLOCKS
    lags: tuple[int, ...] = (1, 4, 12, 26, 52)
    windows: tuple[int, ...] = (4, 12, 26)
    store_encoding: str = "label"

    def __post_init__(self):
        if self.store_encoding not in STORE_ENCODINGS:
            raise SettingsError(
                f"Unknown store encoding '{self.store_encoding}'; choose from {list(STORE_ENCODINGS)}."
            )
        if unknown_blocks := sorted(set(self.blocks) - set(FEATURE_BLOCKS)):
            raise SettingsError(
                f"Unknown feature blocks {unknown_blocks}; choose from {list(FEATURE_BLOCKS)}."
            )
        if any(weeks < 1 for weeks in (*self.lags, *self.windows)):
            raise SettingsError(
                "Lags and windows must be at least one week, or a row would see its own label."
            )


@dataclass(frozen=True)
class BacktestSettings:
    """Direct forecasting settings: weekly horizons, the final holdout, and the expanding-window folds before it."""

    horizons: int = 10
    holdout_weeks: int = 10
    n_folds: int = 5
    test_weeks: int = 10

    def __post_init__(self):
        if min(self.horizons, self.holdout_weeks, self.n_folds, self.test_weeks) < 1:
            raise SettingsError("Every backtest setting must be at least 1.")


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search budget. The search stops at the trial or time limit, whichever is reached first."""

    trials: int = 100
    time_limit_seconds: float = 3600
    seed: int = 42
