"""Table changes on immutable files: a change is a new DataFrame that is
published as a new version; readers of the old version are undisturbed."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import workspace


def update_where(df: DataFrame, predicate: Column, changes: dict[str, Column]) -> DataFrame:
    """SQL ``UPDATE ... SET ... WHERE``: rows where the predicate is true get
    the new values; false or NULL keeps the row as it is."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in changes.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """SQL ``DELETE ... WHERE``: an unknown (NULL) predicate deletes nothing."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def new_version(spark: SparkSession, name: str, root: str | None = None) -> tuple[str, str]:
    """The folder of table ``name`` and the name of its next version."""
    return f"{root or workspace(spark, 'published')}/{name}", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_version(spark: SparkSession, base: str, version: str) -> str:
    """Enter a completely written version in the version list; returns its folder."""
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{base}/versions")
    return f"{base}/version={version}"


def write_version(df: DataFrame, name: str, root: str | None = None) -> str:
    """Write the rows and then the entry in the version list; returns the new folder."""
    base, version = new_version(df.sparkSession, name, root)
    df.write.mode("errorifexists").parquet(f"{base}/version={version}")
    return list_version(df.sparkSession, base, version)


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest completely written version of ``name``, whichever session published it."""
    base = f"{root or workspace(spark, 'published')}/{name}"
    newest = spark.read.parquet(f"{base}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{base}/version={newest}")


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish a new version and make it the catalogue table ``name``, in place of an earlier one."""
    spark = df.sparkSession
    path = write_version(df, name, root)
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")  # the table's files lie outside the catalogue and stay
    return spark.catalog.createTable(name, path, "parquet")


def publish_version(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new immutable version of table ``name`` and point the
    session view ``name`` at it; returns the published rows.

    Each version gets its own folder, so a reader of an earlier version keeps
    reading consistent files.  A line in the table's version list, written
    last, makes the version known to other sessions (``latest_version``).
    """
    spark = df.sparkSession
    out = spark.read.parquet(write_version(df, name, root))
    out.createOrReplaceTempView(name)
    return out


def publish_bucketed(df: DataFrame, name: str, key: str, buckets: int | None = None, root: str | None = None) -> DataFrame:
    """Publish a new version as catalogue table ``name``, dealt into sorted buckets by ``key``.

    Tables with as many buckets (the session's shuffle partitions unless stated)
    join and group by the key without a shuffle, however often that is done.
    Meant for tables with few rows per key, since one key never leaves its bucket.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base, version = new_version(spark, name, root)
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")  # the table's files lie outside the catalogue and stay
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", f"{base}/version={version}").saveAsTable(name))
    list_version(spark, base, version)
    return spark.table(name)


def changed_rows(old: DataFrame, new: DataFrame, key: str, groups: int = 4096) -> DataFrame:
    """What turns one version of a table into another: the key, ``change``, ``changed_columns`` and the new values.

    ``change`` is 'added', 'removed' (new values NULL) or 'changed'; the columns
    that differ are listed in table order for the last.  NULL equals NULL.  The
    key must be unique in each version.

    Rows are first summed up by groups of keys.  Only groups whose sums differ
    are compared row by row, so versions that are mostly alike shuffle little.
    """
    others = [c for c in new.columns if c != key]
    group = F.pmod(F.xxhash64(key), F.lit(groups)).cast("int").alias("key_group")

    def digests(df: DataFrame, sign: int) -> DataFrame:
        # NULLs are marked, since a hash skips them.
        values = [x for c in new.columns for x in (F.col(c), F.col(c).isNull())]
        return df.select(group, (F.xxhash64(*values).cast("decimal(38,0)") * sign).alias("digest"), F.lit(sign).alias("rows"))

    differ = (digests(new, 1).union(digests(old, -1)).groupBy("key_group").agg(F.sum("digest").alias("digest"), F.sum("rows").alias("rows"))
              .where("digest != 0 OR rows != 0").select("key_group"))

    def candidates(df: DataFrame, side: str) -> DataFrame:
        rows = df.select("*", group).join(F.broadcast(differ), "key_group", "left_semi")  # at most ``groups`` rows
        return rows.select(F.col(key), F.struct(*others).alias(side))

    both = candidates(old, "old").join(candidates(new, "new"), key, "full")
    names = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(names) > 0, "changed")
    return (both.select(key, change.alias("change"), F.when(change == "changed", names).alias("changed_columns"), *[f"new.{c}" for c in others])
            .where("change IS NOT NULL"))
