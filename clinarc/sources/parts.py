"""Tables kept in parts, of which a change rewrites only those it touches.

A base folder holds any number of tables, each with a string column ``part``.  A run
writes the touched parts of all its tables below a new version, and then one small
commit that names them.  A part's rows are those of the latest version that names it,
so readers see all tables of a run change at once, and a run that fails half-way stays
invisible.  One run at a time may write to a base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "name string, part string, version long"


class Parts:
    """The tables below ``base`` as of now; ``version`` is the number of the next run."""

    def __init__(self, spark: SparkSession, base: str):
        self._spark, self._base = spark, base
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/commits")
        # One row a part: the driver holds the list of parts, never their rows.
        known = []
        if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            commits = spark.read.schema(_COMMITS).parquet(f"{base}/commits")
            known = commits.groupBy("name", "part").agg(F.max("version").alias("version")).collect()
        self._current = {(r["name"], r["part"]): r["version"] for r in known}
        self.version = max(self._current.values(), default=-1) + 1

    def read(self, name: str, schema: str, parts: list[str] | None = None) -> DataFrame:
        """Current rows of a table, of all parts or of those given; no other file is opened."""
        held: dict[int, list[str]] = {}
        for (table, part), version in self._current.items():
            if table == name and (parts is None or part in parts):
                held.setdefault(version, []).append(part)
        if not held:
            return self._spark.createDataFrame([], f"{schema}, part string")
        wanted = F.lit(False)
        for version, names in held.items():
            wanted |= (F.col("version") == version) & F.col("part").isin(names)
        rows = self._spark.read.schema(f"{schema}, version long, part string").parquet(f"{self._base}/{name}")
        return rows.where(wanted).drop("version")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store rows for the next version, which :meth:`commit` makes current; returns them as stored."""
        path = f"{self._base}/{name}/version={self.version}"
        # A failed run may have left other parts of this version.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def commit(self, touched: dict[str, list[str]]) -> None:
        """Make the written version current in the parts named by table; parts without rows are empty now."""
        rows = [(name, part, self.version) for name, parts in touched.items() for part in parts]
        self._spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self._base}/commits")
        self._current |= {(name, part): version for name, part, version in rows}
        self.version += 1
