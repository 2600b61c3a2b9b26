"""Comparing the members of groups with each other, in tasks of bounded size.

The members of a group are dealt to parts, and a task gets two parts of the group or one
part alone. So any two members meet in some task, however large the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tasks(members: DataFrame, group: str, parts: Column, member: str = "id") -> DataFrame:
    """Repeat each row for the tasks of its group, given the number of ``parts`` of the group.

    The result has a column ``task`` and is sorted, so that each task's rows come together.
    """
    own, other = F.pmod(F.xxhash64(member), parts.cast("long")), F.col("other_part")
    rows = members.withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)))
    task = F.xxhash64(group, F.least(own, other), F.greatest(own, other))
    rows = rows.withColumn("task", task).drop("other_part")
    return rows.repartition("task").sortWithinPartitions("task")


def whole_tasks(batches: Iterator[pa.RecordBatch], most_rows: int = 1 << 14) -> Iterator[pa.Table]:
    """Put batches together so that no task's rows are in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tasks = batch["task"].to_numpy()
        last = int(np.searchsorted(tasks, tasks[-1]))
        if held and (last or held[-1]["task"][-1].as_py() != tasks[0]) and sum(b.num_rows for b in held) + last >= most_rows:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Components after adding links; ``labels`` has the smallest member of each component."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels = further
    return labels
