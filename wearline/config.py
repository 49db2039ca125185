"""Default parameters of the telemetry jobs, as frozen dataclasses.

The values are the defaults of the turbofan workload: which sensors are
monitored, the rolling, lag and slope windows, the label horizon and cap, the
model sizes, the split and the alert and drift thresholds.  Jobs take these
objects as arguments so a caller can change any of them without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

UNIT = "unit_id"
CYCLE = "cycle"
ARRIVAL = "recorded_at"

SETTING_COLUMNS = ("op_setting_1", "op_setting_2", "op_setting_3")
SENSOR_COLUMNS = tuple(f"sensor_{i}" for i in range(1, 22))
TELEMETRY_VALUE_COLUMNS = SETTING_COLUMNS + SENSOR_COLUMNS

# Sensors that carry degradation signal and get engineered features.
MONITORED_SENSORS = (
    "sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8", "sensor_9",
    "sensor_11", "sensor_12", "sensor_13", "sensor_14", "sensor_15",
    "sensor_17", "sensor_20", "sensor_21",
)

# Few-valued readings that the categorical drift tests look at.
FEW_VALUED_READINGS = ("op_setting_3", "sensor_6", "sensor_17")


@dataclass(frozen=True)
class FeatureConfig:
    sensors: tuple[str, ...] = MONITORED_SENSORS
    rolling_windows: tuple[int, ...] = (5, 10, 20)
    lag_steps: tuple[int, ...] = (1, 2, 3)
    slope_window: int = 20
    # Rows per window chunk: a unit longer than this is split into chunks
    # that carry a halo of preceding rows, so one long unit never lands in
    # a single task.
    chunk_rows: int = 10_000
    # Most cycle numbers that a chunk covers; each has one row at most.
    bucket_cycles: int = 100_000

    @property
    def chunk_cycles(self) -> int:
        """Cycle numbers in a chunk."""
        return min(self.chunk_rows, self.bucket_cycles)

    @property
    def lookback(self) -> int:
        """Rows before the current one that any feature frame can reach."""
        return max(max(self.rolling_windows), max(self.lag_steps) + 1, self.slope_window) - 1

    def feature_names(self) -> list[str]:
        names: list[str] = []
        for n in self.rolling_windows:
            names += [f"roll_mean_{n}", f"roll_std_{n}"]
        names += [f"lag_{k}" for k in self.lag_steps]
        names.append(f"slope_{self.slope_window}")
        return names


@dataclass(frozen=True)
class LabelConfig:
    failure_horizon: int = 30
    rul_cap: int | None = 130


@dataclass(frozen=True)
class SequenceConfig:
    length: int = 30
    columns: tuple[str, ...] = SETTING_COLUMNS + MONITORED_SENSORS


@dataclass(frozen=True)
class SplitConfig:
    test_share: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class BoostedTreesConfig:
    rounds: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    seed: int = 42
    # Share of the features that each tree may split on.
    feature_share: float = 0.5
    # Rows that a task holds at a time, and the most tasks per head.
    portion_rows: int = 50_000
    ensembles: int = 16


@dataclass(frozen=True)
class ForestConfig:
    trees: int = 200
    max_depth: int = 12
    seed: int = 42


@dataclass(frozen=True)
class DriftConfig:
    enabled: bool = True
    columns: tuple[str, ...] = MONITORED_SENSORS
    min_current_rows: int = 30
    # Above this many reference values the distance tests are used,
    # otherwise the hypothesis tests.
    small_reference_rows: int = 1000
    few_values: int = 5
    ks_p_value: float = 0.05
    chi2_p_value: float = 0.05
    wasserstein_threshold: float = 0.1
    js_threshold: float = 0.1
    share_threshold: float = 0.5


@dataclass(frozen=True)
class AlertConfig:
    failure_probability: float = 0.8
    rul_below: float = 15.0
    severity: str = "warning"
    min_severity: str = "info"


@dataclass(frozen=True)
class PromotionConfig:
    metric: str = "f1"
    tolerance: float = 0.02


@dataclass(frozen=True)
class ModelConfig:
    name: str = "turbine_health"
    threshold: float = 0.5
    labels: LabelConfig = field(default_factory=LabelConfig)
    features: FeatureConfig = field(default_factory=FeatureConfig)
    boosted: BoostedTreesConfig = field(default_factory=BoostedTreesConfig)
    forest: ForestConfig = field(default_factory=ForestConfig)
    split: SplitConfig = field(default_factory=SplitConfig)
