"""Constants shared by every job: column lists, feature orders and model presets."""

from __future__ import annotations

from dataclasses import dataclass

# The nine sensor measurements carried by every reading, in table order.
MEASUREMENTS = (
    "inj_flow",
    "inj_whp",
    "inj_temp",
    "prod_flow",
    "prod_whp",
    "prod_temp",
    "is_producing",
    "cum_volume",
    "cum_inj_energy",
)

# Columns of a reading besides its measurements.
READING_KEYS = ("seq", "site_id", "recorded_at")

# Default magnitude above which an event counts as significant.
SIGNIFICANT_MAGNITUDE = 0.5
# Magnitude cut used by the three-day window model.
WINDOW_MAGNITUDE = 0.17

# Look-ahead of the reading labels and look-back of the pre-event slices.
EVENT_HORIZON_HOURS = 48
# Days before an event (inclusive of the event day) labelled positive.
LABEL_DAYS_BEFORE = 2

# Trailing row horizons of the reading features and their column suffixes.
READING_HORIZONS = ((12, "1h"), (72, "6h"), (288, "24h"), (576, "48h"))

# Daily rollup: column -> statistics, in output order.
ROLLUP_STATS = (
    ("inj_flow", ("mean", "max", "std")),
    ("inj_whp", ("mean", "max", "std")),
    ("prod_flow", ("mean", "max", "std")),
    ("prod_whp", ("mean", "max", "std")),
    ("inj_temp", ("mean", "max")),
    ("prod_temp", ("mean", "max")),
    ("is_producing", ("mean",)),
)
ROLLUP_COLUMNS = tuple(f"{c}_{s}" for c, stats in ROLLUP_STATS for s in stats)

# The 28 daily features of the window model, in model order.
WINDOW_BASE_FEATURES = ROLLUP_COLUMNS + (
    "pressure_diff",
    "flow_imbalance",
    "temp_diff",
    "inj_whp_max_7d_max",
    "inj_whp_max_7d_mean",
    "flow_imbalance_7d_max",
    "flow_imbalance_7d_mean",
    "pressure_diff_7d_max",
    "pressure_diff_7d_mean",
    "inj_whp_change",
    "inj_flow_change",
)

# The 29 features of the one-day model, in model order.
DAILY_FEATURES = ROLLUP_COLUMNS + (
    "pressure_diff_mean",
    "pressure_diff_max",
    "flow_imbalance_mean",
    "temp_diff_mean",
    "inj_whp_max_7d_max",
    "inj_whp_max_7d_mean",
    "inj_flow_max_7d_max",
    "inj_flow_max_7d_mean",
    "pressure_diff_max_7d_max",
    "pressure_diff_max_7d_mean",
    "inj_whp_change",
    "inj_flow_change",
)

WINDOW_DAYS = 3
# Suffixes of the three day slots of a window sample, oldest first.
WINDOW_SLOT_SUFFIXES = ("_d-2", "_d-1", "_d0")


def _reading_feature_order() -> tuple[str, ...]:
    cols = ["inj_whp", "inj_whp_change"]
    for _, h in READING_HORIZONS:
        cols += [f"inj_whp_mean_{h}", f"inj_whp_std_{h}", f"inj_whp_max_{h}"]
    cols += ["prod_whp", "pressure_diff", "inj_flow", "inj_flow_change"]
    for _, h in READING_HORIZONS:
        cols += [f"inj_flow_mean_{h}", f"inj_flow_std_{h}"]
    cols += ["prod_flow", "flow_imbalance", "temp_diff", "volume_rate", "energy_rate", "hydraulic_power"]
    return tuple(cols)


# The 32 features of the reading model, in model order.
READING_FEATURES = _reading_feature_order()

# Alert rules in evaluation order, with the unit of their learned limits.
RULE_PARAMS = (
    ("inj_whp", "MPa"),
    ("inj_flow", "L/s"),
    ("pressure_diff", "MPa"),
    ("flow_imbalance", "L/s"),
    ("inj_whp_change_rate", "MPa/5min"),
    ("inj_flow_change_rate", "L/s/5min"),
)
RULE_NAMES = tuple(p for p, _ in RULE_PARAMS)

# Daily limits learned by the one-day model.
DAILY_RULE_PARAMS = (
    ("inj_whp_max", "MPa"),
    ("inj_flow_max", "L/s"),
    ("pressure_diff_max", "MPa"),
)

# Quantiles of the yellow and red limits.
YELLOW_QUANTILE = 0.5
RED_QUANTILE = 0.75

# Cut-off candidates swept when tuning the reading model.
THRESHOLD_GRID = (0.05, 0.1, 0.15, 0.2, 0.25, 0.3)
# Cut-off used when every candidate has F1 zero.
FALLBACK_THRESHOLD = 0.1
DEFAULT_CUTOFF = 0.3

# Model percentile bands: RED below 2, YELLOW below 10.
ML_RED_PERCENTILE = 2.0
ML_YELLOW_PERCENTILE = 10.0

# Warning flag bands on the event probability.
WARNING_SEVERE = 0.6
WARNING_WARN = 0.3

LEVELS = ("GREEN", "YELLOW", "RED")


@dataclass(frozen=True)
class ForestPreset:
    """Settings of one risk forest."""

    variant: str
    n_trees: int
    max_depth: int
    min_leaf: int
    weighting: str  # "balanced" or "ratio"
    cutoff: float | None  # None: tuned on the test split
    magnitude: float
    seed: int = 42
    folds: int = 5


WINDOW_PRESET = ForestPreset("window", 300, 12, 2, "balanced", DEFAULT_CUTOFF, WINDOW_MAGNITUDE)
DAILY_PRESET = ForestPreset("daily", 300, 10, 2, "balanced", DEFAULT_CUTOFF, SIGNIFICANT_MAGNITUDE)
READING_PRESET = ForestPreset("reading", 500, 15, 10, "ratio", None, SIGNIFICANT_MAGNITUDE)

TRAIN_FRACTION = 0.8
