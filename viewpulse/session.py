"""Session settings the jobs rely on, and where they keep their work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Parsing and labels in this library do not depend on the session zone, but
    timestamps shown or collected by the caller do; the report is defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Change session settings within this block only."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None or value.startswith("<") else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; the
    jobs keep staging tables, stream checkpoints and outputs below it.  When it
    is unset in a local session (a test, a laptop) a fresh local folder is
    made and set; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="viewpulse-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job below the checkpoint root.

    Every run gets its own folder, so a rerun never mixes with or deletes the
    output of an earlier one.
    """
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
