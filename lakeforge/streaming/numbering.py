"""Batch numbers that stay apart when a stream gets a new checkpoint.

Spark numbers a stream's micro-batches from 0 in each checkpoint, and a table
remembers the numbers it has taken in. Without care, a new checkpoint over an
existing table would repeat old numbers, and its batches would be skipped.
"""

from __future__ import annotations

import json

from lakeforge.storage import PartitionedTable, list_children, path_exists, read_text_file, write_text_file


class BatchNumbers:
    """Turns a stream's batch ids into numbers that ``tables`` have seen from no other checkpoint.

    The first number of each checkpoint is kept with the first table, so a batch
    that is delivered again after a failure keeps its number.
    """

    def __init__(self, checkpoint: str, *tables: PartitionedTable):
        self.checkpoint, self.tables, self.first = checkpoint.rstrip("/"), tables, None

    def __call__(self, batch_id: int) -> int:
        if self.first is None:
            self.first = self._first_number()
        return self.first + batch_id

    def _first_number(self) -> int:
        spark = self.tables[0].spark
        stream = json.loads(read_text_file(spark, f"{self.checkpoint}/metadata"))["id"]
        kept = f"{self.tables[0].path}/streams/{stream}"
        if not path_exists(spark, kept):
            taken = [int(c) for t in self.tables for c in list_children(spark, f"{t.path}/batches") if c.isdigit()]
            write_text_file(spark, kept, str(max(taken, default=-1) + 1))
        return int(read_text_file(spark, kept))
