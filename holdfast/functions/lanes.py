"""Salting for two-stage sketch aggregation.

Each scan task produces one sketch per group, on the order of hundreds of kilobytes. A single-stage
aggregation would shuffle all of a group's sketches to one task, which does not scale to a million
scan tasks. Grouping by a salt (``lane``) first distributes the merge, so the final task reads only
one sketch per salt value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_LANES = 256


def partition_salt() -> Column:
    """Return a salt column that is constant per partition, so it adds no partial aggregates."""
    return (F.spark_partition_id() % MERGE_LANES).alias("lane")
