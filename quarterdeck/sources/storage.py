"""Small file-system helpers over Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder ([] when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def next_version_path(spark: SparkSession, base: str) -> str:
    """Path of the next version folder of a versioned table (v000001, v000002, ...)."""
    versions = [n for n in child_names(spark, base) if n.startswith("v") and n[1:].isdigit()]
    last = max((int(n[1:]) for n in versions), default=0)
    return f"{base.rstrip('/')}/v{last + 1:06d}"


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    """Newest version folder whose write committed (it holds Spark's _SUCCESS marker).

    Readers only see a version once its job has committed, so replacing a table by writing
    a new version is atomic for them, and a stopped write leaves the previous one in place.
    """
    versions = sorted(
        (n for n in child_names(spark, base) if n.startswith("v") and n[1:].isdigit()),
        reverse=True,
    )
    for name in versions:
        candidate = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder this job wrote to ``target``, which must not exist yet."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the calling job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write Spark's empty _SUCCESS marker into a folder whose data is known to be whole."""
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(hpath, True).close()
