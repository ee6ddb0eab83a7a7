"""Read-only access to a directory of tables stored as ``<name>.parquet``, each a file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from frostline.sources import files
from frostline.sources.tables import Table


class Snapshot:
    """An export of deliveries and warehouse state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in the snapshot."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return files.read_parquet(self.spark, table, [self.path(table)])
