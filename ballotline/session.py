"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change answers, not only speed.  Duplicate JSON keys must
# parse (the last value wins), as the service's own JSON reader allows them.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for speed and skew at scale.  They are applied only when the
# session has no value of its own, so a cluster's tuning wins.  Every list reply
# repeats the roster's long texts: zstd stores a repeat in a few bytes, while the
# usual codec looks back less far than one reply is long.  A page is compressed by
# itself, so it must hold far more than one reply.  The JVM never compiles
# generated methods above 8,000 bytes to machine code, as decoding a payload needs;
# Spark splits them up when it knows the limit.
DEFAULT_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.page.size": str(16 * 2**20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to give right answers."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized tables and streaming checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only when the session names
    none (a local session, as in tests) is a fresh local folder made and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="ballotline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder, for one run's output.

    The path itself is not created: writers create it, and refuse to write
    where something already exists.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
