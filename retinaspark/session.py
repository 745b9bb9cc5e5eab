"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it.

    Jobs that write intermediate tables, models, stream checkpoints or outputs
    put them under ``spark.checkpoint.dir``. The setting is read, never
    invented: a machine-local default would break on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    # With its scheme, executors find the folder without knowing the cluster's default storage.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(d)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Working folder of one job over one input folder.

    The input path is part of the name so that runs over different inputs
    never share models, stream checkpoints or outputs.
    """
    from . import STORAGE_LAYOUT

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/retinaspark/layout-{STORAGE_LAYOUT}/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def input_state(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short name for what ``tables`` hold now; any change of a file's path, size or time changes it.

    Jobs put it into the names of what they derive and store, so that later
    runs reuse a result only while its input is the same.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers on every executor.

    Python UDFs defined here refer to the package's modules, which executors
    import. The package is zipped once per application into the shared folder
    and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(d, f)
                    z.write(full, os.path.join("retinaspark", os.path.relpath(full, root)))
    blob = buf.getvalue()
    digest = hashlib.sha1(blob).hexdigest()[:12]
    target = f"{shared_dir(spark)}/retinaspark/_package/retinaspark-{digest}.zip"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(target)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        tmp = jvm.org.apache.hadoop.fs.Path(f"{target}.{app}.tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(blob))
        out.close()
        fs.rename(tmp, p)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
