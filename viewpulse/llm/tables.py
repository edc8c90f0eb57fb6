"""Reading input tables and staging intermediate ones."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from viewpulse.session import run_folder, settings
from viewpulse.sources.landed import table_path

# ASCII white space; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint storage and read it back.

    The table is computed once, however often it is used, and a lost executor
    costs a re-read instead of a recomputation.
    """
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Relay:
    """Stages each table of a series in turn and deletes the one before it, which nothing reads any more."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._job, self._made = spark, job, None

    def stage(self, df: DataFrame) -> DataFrame:
        """Write the next table, which may be computed from the last one."""
        folder = run_folder(self._spark, self._job)
        df.write.option("compression", "zstd").parquet(f"{folder}/table")
        self.end()
        self._made = folder
        return self._spark.read.schema(df.schema).parquet(f"{folder}/table")

    def end(self) -> None:
        """Delete the last table."""
        if self._made:
            made = self._spark._jvm.org.apache.hadoop.fs.Path(self._made)
            made.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(made, True)
            self._made = None


def restart_stalled_workers(spark: SparkSession, seconds: int) -> AbstractContextManager[None]:
    """Within this block, a Python worker that exchanges no data for so long is ended and its task tried again.

    Large groups that go in and out of a worker at the same time can leave it and
    Spark waiting for each other.  ``seconds`` must exceed what one group takes.
    """
    wanted = {"idleTimeoutSeconds": str(seconds), "killOnIdleTimeout": "true"}
    return settings(spark, {f"spark.sql.execution.pyspark.udf.{name}": value for name, value in wanted.items()})


def free_shuffles_early(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, shuffle files go once the query that made them ends.

    For jobs that stage one table after the other: their shuffles would otherwise
    stay on disk until the garbage collector of Spark's driver finds them.
    """
    return settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
