"""Stored day tiles that grow batch by batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.tiles import TILES, day_tiles
from lapsewatch.session import file_system


class TileStore:
    """Day tiles under ``path``, one folder per batch of transfers.

    A batch counts once its folder is complete. So a batch that is added again, as after a
    stop, is neither lost nor counted twice, and nothing stored is ever read to add more.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batches(self) -> dict[str, str]:
        """The folder of every complete batch."""
        files, root = file_system(self.spark, self.path)
        if not files.exists(root):
            return {}
        found = {}
        for name in sorted(s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()):
            if files.exists(file_system(self.spark, f"{self.path}/{name}/_SUCCESS")[1]):
                found.setdefault(name.rpartition("~")[0], f"{self.path}/{name}")
        return found

    def add(self, transfers: DataFrame, batch: str) -> bool:
        """Sum up parsed transfers as a new batch; False if it is there already."""
        if batch in self.batches():
            return False
        day_tiles(transfers).write.parquet(f"{self.path}/{batch}~{uuid.uuid4().hex[:8]}")
        return True

    def read(self, stream: str | None = None) -> DataFrame:
        """All tiles, or those of one stream's batches (named ``stream-number``)."""
        folders = [folder for batch, folder in self.batches().items() if stream in (None, batch.rpartition("-")[0])]
        if not folders:
            return self.spark.createDataFrame([], TILES)
        return self.spark.read.schema(TILES).parquet(*folders)
