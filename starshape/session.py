"""Session helpers: recommended settings and the shared work folder.

Jobs that write tables, collections, checkpoints or streaming state put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be shared storage (HDFS, S3, ABFS, ...) so that any executor, and a restarted
application, can read what another wrote. Only when the setting is absent, as
in a local test session, do we create a private folder and register it.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; tests and the bench use them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Wide aggregates (one per course) generate long methods; splitting them
    # keeps each under the JIT's size limit.
    "spark.sql.codegen.methodSplitThreshold": "256",
}


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply runtime SQL settings for the actions inside the block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starshape") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder). If neither is set, a local session gets a private folder,
    registered as its checkpoint folder; on a cluster that is an error, since
    executors could not see such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="starshape-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/starshape/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of ``run_folder`` that this run wrote and no later step reads."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def cache_folder(spark: SparkSession, name: str, fingerprint: str) -> str:
    """A stable folder for a derived artifact of one source snapshot."""
    return f"{checkpoint_root(spark)}/starshape/cache/{name}-{fingerprint}"


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path in its form.

    A path without a scheme belongs to the cluster's default file system.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, length and modification time of every file at or below ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    files, states = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        states.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(states)


def file_bytes(spark: SparkSession, path: str) -> int:
    """Length of all files at or below ``path``."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file that records a finished step."""
    fs, hadoop_path = _file_system(spark, path)
    stream = fs.create(hadoop_path, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The first line of a marker file, or None if it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()
