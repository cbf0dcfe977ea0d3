"""Tables and files that operators keep in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quantpanel.session import run_dir, ship_package

# Nothing needs the shuffle files behind a written table, so Spark removes them at once and not when it
# next collects garbage.  Texts are long, and a task holds several copies of a batch, so batches are short.
WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": ("true", "false"),
                 "spark.sql.execution.arrow.maxRecordsPerBatch": ("2000", "10000")}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; also readies the package's task functions."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_with_tasks(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast an object of this package; tasks call the result to get it.

    A broadcast value is pickled with a mere reference to its class, which workers may
    not be able to import.  So only the object's fields are broadcast, and its class
    travels with the task's function.
    """
    kind, fields = type(value), spark.sparkContext.broadcast(vars(value))

    def rebuilt():
        again = object.__new__(kind)
        again.__dict__.update(fields.value)
        return again

    return rebuilt


def write(df: DataFrame, path: str) -> None:
    """Write a table of this package; the session's settings are the same afterwards."""
    conf = df.sparkSession.conf
    before = {name: conf.get(name, default) for name, (_, default) in WHILE_WRITING.items()}
    for name, (value, _) in WHILE_WRITING.items():
        conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs no more than the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
