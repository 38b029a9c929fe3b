"""Shuffles of wide rows whose tasks stay small however many rows there are."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one task gets to sort, on average: about 250 MB of memory for tickets.
ROWS_PER_TASK = 500_000
#: How many times as many rows a task gets before a shuffle has more tasks than Spark can write to directly.
MOST_TIMES_ROWS = 4


def tasks_for(rows: int, rows_per_task: int = ROWS_PER_TASK, direct: int = 200) -> int:
    """How many tasks share ``rows`` behind a shuffle.

    Rows for up to ``direct`` tasks go to files as they come.  With more, each task before the
    shuffle gathers all its rows in memory first, so that number is only passed when tasks would
    otherwise get far more than ``rows_per_task``.
    """
    tasks = -(-rows // rows_per_task)
    return min(tasks, max(direct, -(-tasks // MOST_TIMES_ROWS)))


def dealt_by(df: DataFrame, key: str, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` shuffled by ``key`` to as many tasks as its number of ``rows`` needs.

    Up to the session's number of shuffle partitions, Spark chooses how many there are.
    """
    tasks = tasks_for(rows, rows_per_task, int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")))
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(key)
    return df.repartition(tasks, key)


# Between packed texts, and before the letter that stands for either sign within a text.
_END, _ESCAPE = "\x02", "\x01"


def _packed(name: str) -> Column:
    escaped = F.replace(F.replace(F.col(name), F.lit(_ESCAPE), F.lit(_ESCAPE + "e")), F.lit(_END), F.lit(_ESCAPE + "s"))
    return F.coalesce(escaped, F.lit(_ESCAPE))


def _unpacked(packed: str, place: int) -> Column:
    text = F.split_part(packed, F.lit(_END), F.lit(place))
    plain = F.replace(F.replace(text, F.lit(_ESCAPE + "s"), F.lit(_END)), F.lit(_ESCAPE + "e"), F.lit(_ESCAPE))
    return F.when(text != _ESCAPE, plain)


def with_packed_texts(df: DataFrame, step: Callable[[DataFrame], DataFrame], apart: Sequence[str] = ()) -> DataFrame:
    """``step(df)``, where the step gets all texts but those ``apart`` as one column.

    A row of many short texts takes a third less space in a shuffle that way.  The step must keep
    all columns.  It is meant for rows that are needed whole, as no text can be left out of it.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in apart]
    if len(texts) < 2:
        return step(df)
    packed = df.select(*[c for c in df.columns if c not in texts], F.concat_ws(_END, *map(_packed, texts)).alias("__texts"))
    return step(packed).select(*[_unpacked("__texts", texts.index(c) + 1).alias(c) if c in texts else c for c in df.columns])
