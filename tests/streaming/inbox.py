from pathlib import Path

import pyarrow.parquet as pq

from tests import builders as build
from tillwise.schema import LINE_FEED
from tillwise.streaming.feeds import read_stream


class Inbox:
    """Source directory for streaming tests. Files are added atomically, so a stream never reads a partial file."""

    def __init__(self, spark, folder: Path, table: str = LINE_FEED):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.files = 0
        (folder / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, records, without=()):
        self.files += 1
        staging_path = self.folder / f"{self.files}.parquet"
        pq.write_table(
            build.make_arrow_table(self.table, records).drop_columns(list(without)),
            staging_path,
        )
        staging_path.rename(self.folder / f"{self.table}.parquet" / staging_path.name)

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.table, max_files=1)
