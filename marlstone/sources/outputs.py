"""Output directory for a job's tables, reports and prediction files."""

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.sources.delimited import ID_COLUMN, LABEL_COLUMN, write_csv
from marlstone.workspace import run_concurrently, new_shared_path

_log = logging.getLogger(__name__)


class JobOutput:
    """Writes job output under ``folder``, or a new directory in shared storage. Never overwrites existing output."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_shared_path(spark, "output")
        _log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def reports(self, **reports: DataFrame) -> None:
        """Write summary tables to ``reports/<name>``."""
        write_tasks = (
            functools.partial(df.write.parquet, self.path(f"reports/{name}"))
            for name, df in reports.items()
        )
        run_concurrently(self.spark, write_tasks)

    def submission(
        self,
        df: DataFrame,
        id_col: str,
        prediction_col: str,
        header: str = LABEL_COLUMN,
    ) -> None:
        """Write predictions to ``submission`` as CSV with the columns ID and ``header``."""
        write_csv(
            df.select(
                F.col(id_col).alias(ID_COLUMN), F.col(prediction_col).alias(header)
            ),
            self.path("submission"),
        )
