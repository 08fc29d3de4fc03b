"""Session-level helpers: where jobs write, and size-checked broadcasts.

Jobs write intermediate and output tables under the folder the session names
in `spark.checkpoint.dir`, which on a cluster is shared storage.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("tracklab")

# Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

# Rows of a partition that models are fitted on, and ratings of an ALS block; both have a least number.
# Each partition shuffles a forest's statistics of all open nodes, however few its rows are.
FIT_ROWS, FIT_PARTITIONS = 1_000_000, 32
BLOCK_RATINGS, FIT_BLOCKS = 1_000_000, 10


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's `spark.checkpoint.dir`.

    When it is unset on a local session, a new temporary folder is taken and
    set as the checkpoint folder.  A cluster session must set it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tracklab jobs")
    base = tempfile.mkdtemp(prefix="tracklab-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure Dataset.checkpoint() and ML checkpoints have a folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(spark)}/rdd-checkpoints")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{work_dir(spark)}/tracklab/{label}-{uuid.uuid4().hex[:12]}"


def fit_partitions(rows: int) -> int:
    return max(FIT_PARTITIONS, -(-rows // FIT_ROWS))


def fit_blocks(ratings: int) -> int:
    return max(FIT_BLOCKS, -(-ratings // BLOCK_RATINGS))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Partitions by `key`, each sorted by it; their number follows from that of the rows.

    Tree fits draw their samples per partition, so the same rows must lie in the
    same partitions for a model not to depend on cores or file sizes.
    """
    return df.repartition(fit_partitions(df.count()), key).sortWithinPartitions(key)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to a new folder under the work folder and read it back.

    Later actions (size checks, joins) read the stored rows instead of
    recomputing the plan, and the lineage is cut, so a lost executor does not
    replay the work before this point.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_files(spark: SparkSession, path: str, ending: str = ".parquet") -> bool:
    """Whether any file below `path` has this ending; stops at the first one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(ending):
            return True
    return False


def _version_numbers(spark: SparkSession, base: str) -> list:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith("v=")
                  and st.getPath().getName()[2:].isdigit())


def next_version(spark: SparkSession, base: str) -> str:
    """A new folder `v=<n>` under `base`, numbered after every existing one.

    Outputs that are rewritten by later runs go to new version folders;
    readers take the newest complete one, and nothing earlier is deleted.
    """
    numbers = _version_numbers(spark, base)
    return f"{base.rstrip('/')}/v={(numbers[-1] + 1) if numbers else 1:08d}"


def latest_version(spark: SparkSession, base: str, marker: str) -> str:
    """The newest `v=<n>` folder under `base` holding `marker`, or None."""
    for n in reversed(_version_numbers(spark, base)):
        path = f"{base.rstrip('/')}/v={n:08d}"
        if path_exists(spark, f"{path}/{marker}"):
            return path
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest) through Hadoop."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting `small` only when its row count is proven small.

    The count is an extra, cheap job over the small side; above the bound the
    join is left to the planner (shuffle join, with adaptive skew handling).
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    log.info("join side has %d rows; not broadcast", n)
    return big.join(small, on, how)
