"""Fixed timestamps used by the named queries. The underlying operators take these as arguments."""

from datetime import UTC, datetime

# Reporting period: start inclusive, end exclusive.
PERIOD_START = datetime(2025, 2, 24, tzinfo=UTC)
PERIOD_END = datetime(2025, 3, 10, tzinfo=UTC)

# Models are trained on events before this cutoff and evaluated on the holdout period that follows.
TRAINING_CUTOFF = datetime(2025, 3, 7, tzinfo=UTC)

# The job's initial start time and restart time when replaying stored messages.
FIRST_START_TIME = datetime(2025, 2, 24, 12, tzinfo=UTC)
RESTART_TIME = datetime(2025, 3, 3, 12, tzinfo=UTC)
