"""Spark session settings and the shared storage root used by the jobs.

The jobs write their outputs (landed CSVs, series exports, new versions of the
price table, published marts, streaming checkpoints) below one shared folder.
That folder is the cluster's ``spark.checkpoint.dir`` when it is set, since a
cluster names it for exactly this purpose: storage every executor can reach and
that survives the loss of any one of them. Without it the session's warehouse
folder is used, unless that is local to each machine of a cluster.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date and timestamp logic, adaptive
# execution so joins against small per-download or per-ticker tables become
# broadcasts only when their measured size is small, and skew splitting.
# Generated methods are kept under HotSpot's 8000-byte compilation limit: the
# wide decimal projections otherwise produce methods the JIT refuses to compile,
# which then run interpreted, many times slower.
JOB_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings fixed when a session starts. A long-lived session runs many distinct
# plans whose generated classes are costly to compile; a larger cache keeps
# them instead of recompiling after eviction.
SESSION_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(master: str | None = None, app_name: str = "pricemarts",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session-level settings the jobs depend on."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: spark.checkpoint.dir, else the warehouse.

    On a cluster a warehouse on a local file system raises an error, as other
    machines would not see the files; a mounted share can be named explicitly.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
        if scheme == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"Set spark.checkpoint.dir to a folder that all machines share; the warehouse {root} is local")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` below the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/pricemarts/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def utc_now() -> _dt.datetime:
    """Current UTC time as a naive datetime, the type stored in ``ingested_at``."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
