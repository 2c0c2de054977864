"""Statistical models fitted to stored readings and station documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_START_HOUR = 18


def is_held_out() -> Column:
    """Return whether ``t`` is in the evening hours, which are held out from training for evaluation."""
    return F.hour("t") >= HOLDOUT_START_HOUR
