"""Run settings read from the Spark session.

Settings (all optional):

* ``spark.brickyard.asOf`` - the run's reference time (ISO text, UTC).  It
  decides which birth dates count as "in the future", the upper bound of
  order-date checks and customer ages.  When unset, :data:`DEFAULT_AS_OF` is
  used: the cut-off of the delivered feeds, so reruns on the same feeds give
  the same tables.  Pass ``as_of=datetime.now(timezone.utc)`` for a live run.
* ``spark.brickyard.warehouse`` - root folder of the stored layers.  When
  unset, ``<spark.sql.warehouse.dir>/brickyard`` is used, which on a cluster is
  the shared warehouse location.
* ``spark.checkpoint.dir`` - shared folder for lineage cuts.  Read from the
  session; only filled in (below the warehouse root) when the session has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.brickyard.asOf"
WAREHOUSE_CONF = "spark.brickyard.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Cut-off of the delivered feeds: order dates run to the end of 2024.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def resolve_as_of(spark: SparkSession, as_of: dt.datetime | str | None = None) -> dt.datetime:
    """Return the run's reference time as an aware UTC datetime."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Root folder of the stored layers (argument, session setting, or default)."""
    if warehouse:
        return warehouse.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/brickyard"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """Return the session's checkpoint folder, setting one under the warehouse if unset.

    The fallback lives below the warehouse root, which is shared storage on a
    cluster, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    target = configured or (fallback_root.rstrip("/") + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
