"""Groups of rows for work inside tasks, with large groups spread over several tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Give each row the ``task`` (or tasks) in which it meets the rest of its group.

    ``rows`` holds the size of the group in a column ``rows`` and a column ``node``.  A group
    of more than ``most`` rows is cut into blocks by node, and every two blocks share a task,
    so that any two rows of a group meet somewhere and no task holds more than two blocks.
    """
    blocks = F.ceil(F.col("rows") / F.lit(most))
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks)
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: x != own),
        lambda x: F.xxhash64(group, F.least(x, own), F.greatest(x, own)),
    )
    return rows.withColumn("task", F.explode(F.when(blocks == 1, F.array(F.xxhash64(group))).otherwise(pairs)))


def runs_of(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of an integer column by which the rows are sorted."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table, keys = pa.Table.from_batches([batch]), batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(column)[-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(table.slice(a, b - a))
            if b < len(keys):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)
