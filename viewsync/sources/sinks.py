"""Idempotent appends and snapshot writes.

Plain Parquet has no UPDATE or MERGE, so every changed table is written as a
new snapshot folder and inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep the first row per key in ``order`` (arrival order with deterministic ties)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows never change; only batch rows whose key is absent are added.

    ``batch`` must already hold one row per key.
    """
    if target is None:
        return batch
    fresh = batch.join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its form."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one snapshot; by default refuses to overwrite anything."""
    df.write.mode(mode).parquet(path, compression="zstd")


def _snapshot_folders(spark: SparkSession, root: str) -> list[str]:
    """Snapshot folders ``v<NNNNNN>`` under ``root``, unfinished ones included, oldest first."""
    if not path_exists(spark, root):
        return []
    fs, p = hadoop_path(spark, root)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [f"{root.rstrip('/')}/{n}" for n in names if n.startswith("v")]


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Finished snapshot folders under ``root``, oldest first."""
    return [folder for folder in _snapshot_folders(spark, root) if is_complete(spark, folder)]


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot of the table at ``root``; returns its folder.

    A number that a crashed write took is not used again.
    """
    spark = df.sparkSession
    existing = _snapshot_folders(spark, root)
    number = int(existing[-1].rsplit("/v", 1)[1]) + 1 if existing else 1
    path = f"{root.rstrip('/')}/v{number:06d}"
    write_table(df, path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest finished snapshot of a table, or None when it has none."""
    snaps = list_snapshots(spark, root)
    if not snaps:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snaps[-1])


class StepStore:
    """Finished step outputs of one run, kept under ``root`` on shared storage.

    ``put`` writes a step into a fresh attempt folder and reads it back, which
    cuts the lineage; ``get`` returns a finished attempt or None. A stopped run
    given the same ``root`` picks up every finished step and redoes only the
    rest, so its tables equal those of an uninterrupted run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self, name: str) -> list[str]:
        folder = f"{self.root}/{name}"
        if not path_exists(self.spark, folder):
            return []
        fs, p = hadoop_path(self.spark, folder)
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        return [f"{folder}/{n}" for n in names
                if n.startswith("attempt-") and is_complete(self.spark, f"{folder}/{n}")]

    def done(self, name: str) -> bool:
        return bool(self._attempts(name))

    def get(self, name: str) -> DataFrame | None:
        attempts = self._attempts(name)
        return self.spark.read.parquet(attempts[0]) if attempts else None

    def folder(self, name: str) -> str | None:
        """Where the finished step ``name`` is stored."""
        return (self._attempts(name) or [None])[0]

    def put(self, name: str, df: DataFrame) -> DataFrame:
        import uuid

        path = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
        write_table(df, path)
        return self.spark.read.parquet(path)

    def get_or_put(self, name: str, build) -> DataFrame:
        """The finished step ``name``, computing it with ``build()`` when missing."""
        found = self.get(name)
        return found if found is not None else self.put(name, build())
