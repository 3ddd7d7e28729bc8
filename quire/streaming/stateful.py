"""Custom per-key state across micro-batches.

``running_totals`` emits, for every record of a stream, the running count of its key up
to and including that record. Spark's streaming aggregations emit one row per key, not
per record, so the count per key is kept with ``applyInPandasWithState``: each
micro-batch, every key's rows (all of its Arrow chunks) are ordered, numbered from the
stored total, and the new total is stored. The state is one integer per key.

Within a micro-batch rows are ordered by the given columns; across micro-batches they
count in arrival order, so a record arriving in a later batch counts after every earlier
batch's records of its key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType


def running_totals(stream: DataFrame, key: str, order: list[str], total_col: str = "total") -> DataFrame:
    """Every row of ``stream`` with ``total_col``: the count of its key so far, itself included."""
    out_schema = StructType([*stream.schema.fields, StructField(total_col, LongType())])
    columns = [f.name for f in stream.schema.fields]

    def number(key_value: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = int(state.get[0]) if state.exists else 0
        rows = pd.concat(list(chunks), ignore_index=True)
        rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
        rows[total_col] = seen + np.arange(1, len(rows) + 1, dtype="int64")
        state.update((seen + len(rows),))
        yield rows[[*columns, total_col]]

    return stream.groupBy(key).applyInPandasWithState(
        number, out_schema, StructType([StructField("seen", LongType())]), "append", GroupStateTimeout.NoTimeout
    )
