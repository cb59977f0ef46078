"""Defaults of the proximity monitor: thresholds, status colours, commands, topics.

Every operator takes these as parameters; the values here are the defaults the
monitor was specified with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Largest float32, reported as the distance of a pose that has no peer yet.
FLOAT32_MAX = 3.4028234663852886e38

# Distance thresholds in metres: below STOP a scene stops and shows red,
# below WARN it shows yellow, otherwise green.
STOP_THRESHOLD = 3.0
WARN_THRESHOLD = 4.0

# Status colours as (r, g, b).
STATUS_COLORS = {
    "red": (255, 0, 0),
    "yellow": (250, 250, 0),
    "green": (0, 255, 0),
}

# Movement commands as Twist: linear x, y, z then angular x, y, z.
MOVEMENT_COMMANDS = {
    "stop": (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    "circle": (1.0, 0.0, 0.0, 0.0, 0.0, 1.0),
}

# Broker topics and schema-registry ids of the fleet.
POSE_TOPIC = "fleet.positions"
MOVEMENT_TOPIC = "fleet.movement-commands"
COLOR_TOPIC = "fleet.background-color"
POSE_SUBJECT = "fleet.positions-value"
POSE_SCHEMA_ID = 57
TWIST_SCHEMA_ID = 42
COLOR_SCHEMA_ID = 43

# Rows of one scene are cut into blocks of this many consecutive seq values,
# so one huge scene is spread over many tasks.  Only the small summaries of
# earlier blocks travel between them.
DEFAULT_BLOCK_SPAN = 1 << 20


@dataclass(frozen=True)
class MonitorParams:
    """Thresholds, colours, commands and schema ids of one monitor run."""

    stop: float = STOP_THRESHOLD
    warn: float = WARN_THRESHOLD
    colors: dict = field(default_factory=lambda: dict(STATUS_COLORS))
    commands: dict = field(default_factory=lambda: dict(MOVEMENT_COMMANDS))
    twist_schema_id: int = TWIST_SCHEMA_ID
    color_schema_id: int = COLOR_SCHEMA_ID
    block_span: int = DEFAULT_BLOCK_SPAN
