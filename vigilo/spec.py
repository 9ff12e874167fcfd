"""Monitor definitions and column kinds.

A :class:`MonitorSpec` says which columns play which role (time, model id, prediction,
label, score) and how the table is grouped (granularities and slicing expressions). Every
other column is profiled according to its kind.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

from vigilo.functions.scalars import NUMERIC_TYPES, TIME_TYPES

KEY = "key"
TIMESTAMP = "timestamp"
MODEL = "model"
DISCRETE = "discrete"
CONTINUOUS = "continuous"
OTHER = "other"

INFERENCE = "INFERENCE"
TIME_SERIES = "TIME_SERIES"
SNAPSHOT = "SNAPSHOT"
REGRESSION = "REGRESSION"


@dataclass(frozen=True)
class MonitorSpec:
    """Roles and grouping of a monitored table.

    ``pooled`` adds an all-models group next to the per-model groups, so that consecutive
    drift also compares an old model's window with a new model's window.
    """

    table: str = ""
    profile_type: str = INFERENCE
    timestamp_col: str | None = None
    model_col: str | None = None
    prediction_col: str | None = None
    label_col: str | None = None
    score_col: str | None = None
    problem_type: str | None = "CLASSIFICATION"
    granularities: tuple[str, ...] = ("1 day",)
    slices: tuple[str, ...] = ()
    baseline_table: str | None = None
    key_cols: tuple[str, ...] = ()
    pooled: bool = True
    monitor_id: int | None = None

    def with_(self, **kw) -> "MonitorSpec":
        return replace(self, **kw)

    def column_kinds(self, schema: T.StructType) -> dict[str, str]:
        """Kind of every column: key, timestamp, model, discrete, continuous or other.

        Strings, booleans, and a classifier's prediction and label are discrete; other numbers
        are continuous. Keys, timestamps, the model id and nested types get null counts only.
        """
        kinds: dict[str, str] = {}
        for f in schema.fields:
            name, dt = f.name, f.dataType
            if name in self.key_cols:
                kinds[name] = KEY
            elif name == self.model_col:
                kinds[name] = MODEL
            elif isinstance(dt, TIME_TYPES):
                kinds[name] = TIMESTAMP
            elif name in (self.prediction_col, self.label_col) and self.problem_type != REGRESSION:
                kinds[name] = DISCRETE
            elif isinstance(dt, (T.StringType, T.BooleanType)):
                kinds[name] = DISCRETE
            elif isinstance(dt, NUMERIC_TYPES):
                kinds[name] = CONTINUOUS
            else:
                kinds[name] = OTHER
        return kinds

    def numeric_columns(self, schema: T.StructType) -> list[str]:
        """Non-key numeric columns: they get mean, min, max and percentiles."""
        kinds = self.column_kinds(schema)
        return [f.name for f in schema.fields
                if isinstance(f.dataType, NUMERIC_TYPES) and kinds[f.name] in (DISCRETE, CONTINUOUS)]

    def continuous_columns(self, schema: T.StructType) -> list[str]:
        kinds = self.column_kinds(schema)
        return [f.name for f in schema.fields if kinds[f.name] == CONTINUOUS]

    def discrete_columns(self, schema: T.StructType) -> list[str]:
        kinds = self.column_kinds(schema)
        return [f.name for f in schema.fields if kinds[f.name] == DISCRETE]


# Roles of the fly-ball catch classifier's inference log, the project's main table.
PLAY_LOG = MonitorSpec(
    table="play_inference",
    profile_type=INFERENCE,
    timestamp_col="event_timestamp",
    model_col="model_version",
    prediction_col="predicted_caught",
    label_col="actual_caught",
    score_col="caught_probability",
    granularities=("1 day",),
    slices=("fielder_position", "venue"),
    key_cols=("play_id", "game_id"),
    monitor_id=9001,
)

PLAY_BASELINE = "play_baseline"

# Roles of the carry-distance regression model's log, whose model id has a name of its own.
DISTANCE_LOG = MonitorSpec(
    table="distance_inference",
    timestamp_col="event_timestamp",
    model_col="model_id",
    prediction_col="predicted_distance",
    label_col="actual_distance",
    problem_type=REGRESSION,
    slices=("venue",),
    key_cols=("prediction_id",),
)


def spec_from_row(row) -> MonitorSpec:
    """Build a spec from one row of a monitor-definition table."""
    d = row.asDict() if hasattr(row, "asDict") else dict(row)
    return MonitorSpec(
        table=(d.get("table_name") or "").strip(),
        profile_type=(d.get("profile_type") or "").strip().upper(),
        timestamp_col=d.get("timestamp_col"),
        model_col=d.get("model_id_col"),
        prediction_col=d.get("prediction_col"),
        label_col=d.get("label_col"),
        score_col=None,
        problem_type=d.get("problem_type"),
        granularities=tuple(d.get("granularities") or ()),
        slices=tuple(d.get("slicing_exprs") or ()),
        baseline_table=(d.get("baseline_table") or None),
        key_cols=PLAY_LOG.key_cols,
        pooled=True,
        monitor_id=d.get("monitor_id"),
    )
