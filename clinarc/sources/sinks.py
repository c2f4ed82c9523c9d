"""Sinks: full-refresh and append writes, clustered layout, snapshot upserts,
per-file replacement and schema conformance.

Parquet tables have no MERGE or DELETE, so changes are written as a new
snapshot (or as replaced partitions) and never overwrite a path being read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Iterable[str] | None = None) -> str:
    """Write ``df`` as Parquet: ``overwrite`` is a full refresh, ``append`` adds rows.

    With ``partition_by`` and dynamic partition overwrite, ``overwrite`` replaces
    only the partitions present in ``df``."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_clustered(df: DataFrame, path: str, cols: list[str], num_files: int | None = None) -> str:
    """Store ``df`` clustered by ``cols``: range-partitioned on them so each file
    covers a contiguous key range, and sorted within each file, so per-key range
    reads skip most files through Parquet min/max statistics.  Rows are unchanged."""
    n = num_files or max(1, df.sparkSession.sparkContext.defaultParallelism)
    (df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in cols])
       .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in cols])
       .write.mode("overwrite").parquet(path))
    return path


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str], now: Column) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` as a new snapshot.

    Matched rows take the source's values and ``updated_at = now`` but keep their
    ``created_at``; new keys are inserted with both times ``now``; target rows
    whose key is absent from the source are kept unchanged.  NULL keys never match."""
    value_cols = [c for c in source.columns if c not in keys and c not in ("created_at", "updated_at")]
    src = source.select(*keys, *value_cols)
    if target is None:
        return src.withColumn("created_at", now).withColumn("updated_at", now)
    s = src.withColumn("_s_present", F.lit(1)).alias("s")
    t = target.withColumn("_t_present", F.lit(1)).alias("t")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    in_s = F.col("s._s_present").isNotNull()
    in_t = F.col("t._t_present").isNotNull()
    out = [F.when(in_s, F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    out += [F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in value_cols]
    out += [
        F.when(in_s & in_t, F.col("t.created_at")).when(in_s, now).otherwise(F.col("t.created_at")).alias("created_at"),
        F.when(in_s, now).otherwise(F.col("t.updated_at")).alias("updated_at"),
    ]
    return j.select(*out)


def replace_by_file(target: DataFrame, batch: DataFrame, files: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Idempotent reload: drop every target row of the files listed in ``files``,
    then append ``batch``.  Running it twice with the same batch changes nothing."""
    keep = target.join(files.select(F.col(file_col)).distinct(), file_col, "left_anti")
    return keep.unionByName(batch, allowMissingColumns=True)


def conform_schema(df: DataFrame, spec: list[tuple[str, str, T.DataType]]) -> DataFrame:
    """Select and rename the expected columns; absent ones become typed NULLs.

    ``spec`` is a list of (output name, source name, type)."""
    have = set(df.columns)
    cols = []
    for out, src, dtype in spec:
        if src in have:
            cols.append(F.col(src).cast(dtype).alias(out))
        else:
            cols.append(F.lit(None).cast(dtype).alias(out))
    return df.select(*cols)
