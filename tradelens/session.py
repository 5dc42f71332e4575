"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for. AQE coalesces small shuffle partitions
# (to the advisory size rather than to keep many small tasks), splits skewed
# join partitions and can turn a sort-merge join whose side turns out small
# into a broadcast at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark remove checkpoint files of intermediates no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tradelens", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where only the session's context has one, its parent is taken: Spark adds a
    folder for each application, and stored outputs must outlive that. Without
    either, a folder below the warehouse is used and registered with Spark.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() or "").rpartition("/")[0]
    root = root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tradelens_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return "/".join([checkpoint_root(spark), "tradelens", *parts])


def dataset_tag(base_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(base_dir) if "://" not in base_dir else base_dir
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{os.path.basename(norm.rstrip('/')) or 'data'}-{digest}"


def new_run_id() -> str:
    """A fresh id for outputs that belong to one run only."""
    return uuid.uuid4().hex[:12]


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where one job reads the same expensive intermediate (such as the
    sales mart with its fan-out joins) several times: later readers scan the
    stored rows instead of recomputing them, and a lost executor only costs
    a re-read, not a recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
