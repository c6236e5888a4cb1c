"""Session settings the jobs rely on.

All times are handled as UTC instants. The jobs never depend on the session
time zone for date arithmetic (see ``functions.timefn``), but a UTC session
keeps displayed values and Parquet round trips unambiguous.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from at any scale: adaptive execution re-plans
# joins from runtime sizes (a side is broadcast only when its measured size
# is under the threshold), splits skewed shuffle partitions and coalesces
# tiny ones after a filter towards the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state lives on local disk with its changes in the checkpoint, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "deliverylens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the runtime-changeable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Some deployments lock settings; the jobs stay correct without them.
            pass
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def is_single_machine(spark: SparkSession) -> bool:
    """Whether the driver and every executor run in one local process."""
    return re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``, or the application in
    ``SparkContext.setCheckpointDir``. With neither, a single-machine session
    gets a fresh folder once per application; on a cluster that folder would
    be invisible to the executors, so a ``ValueError`` asks for the setting.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not is_single_machine(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        app = context.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="deliverylens-ckpt-")
        configured = _LOCAL_ROOTS[app]
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured
