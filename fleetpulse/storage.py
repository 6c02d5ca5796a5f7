"""Small file-system helpers over the Hadoop FileSystem of the session.

They list and test folders written by these jobs (snapshots, changelogs, landing
tables), on whatever storage the paths name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder with at least one entry (or a file)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return False
    return not fs.getFileStatus(p).isDirectory() or len(fs.listStatus(p)) > 0


def numbered_dirs(spark: SparkSession, path: str, prefix: str, committed: bool = True) -> list[int]:
    """Numbers N of sub-folders ``<prefix>N`` of ``path``, ascending; with ``committed``
    only those holding a ``_SUCCESS`` marker."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if not committed or fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
