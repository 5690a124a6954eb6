"""Shared scratch storage for intermediate tables that must survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillmart.session import is_local
from tillmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmart-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so it is computed only once.

    The copy truncates the lineage, survives executor loss and gives the planner accurate size
    statistics for choosing join strategies. It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).make_temporary()}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
