"""Domain constants and types shared by all pipeline stages."""

from dataclasses import dataclass

DAY_KEY = ["aircraftid", "timeid"]

# Flight hours, flight cycles, delay minutes and daily sensor average, in feature vector order.
FEATURES = ["fh", "fc", "dm", "sensoravg"]

# Class labels. Maintenance always has index 1.
MAINTENANCE = "Maintenance"
NON_MAINTENANCE = "NonMaintenance"
CLASSES = (NON_MAINTENANCE, MAINTENANCE)

# The subsystem monitored by the sensor, and the unscheduled event kinds.
WATCHED_SUBSYSTEM = "3453"
GROUNDING = "AircraftOnGround"
UNSCHEDULED_KINDS = (GROUNDING, "Delay", "Safety")

HORIZON_DAYS = 7
DEFAULT_MODEL = "model"

TRAIN = "train"
VALIDATION = "validation"

# Status of a row, file or request that passed validation.
OK = "ok"


@dataclass(frozen=True)
class Target:
    """Prediction target: an event of these kinds in this subsystem, 0 to ``horizon_days`` ahead."""

    subsystem: str = WATCHED_SUBSYSTEM
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self) -> None:
        if self.horizon_days < 0:
            raise ValueError(
                f"horizon_days must not be negative, got {self.horizon_days}"
            )


DEFAULT_TARGET = Target()
