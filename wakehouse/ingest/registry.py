"""Look up files in the registry or quarantine at a cost that scales with batch size rather than table size.

A file key encodes its upload time. Both tables are partitioned by upload week and clustered by upload hour.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.times import HOUR, WEEK
from wakehouse.tables import BY_UPLOAD_HOUR, Table

# A backlog of more hours than this covers most of its weekly partitions, so filtering by hour would prune little.
_MAX_LISTED_HOURS = 100


def upload_hours() -> Column:
    """Return an aggregate expression that collects the distinct upload hours derived from `file_key`."""
    return F.collect_set(BY_UPLOAD_HOUR.value())
