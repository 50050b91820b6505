"""Physical plans as text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(rows: DataFrame) -> str:
    """The plan as it ran, or as it would begin if it has not."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """The plans of all Parquet writes meanwhile. What a job returns is often just a read of one."""
    plans, write = [], DataFrameWriter.parquet

    def recording(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording)
        yield plans
