"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import hypothesis
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import packets
from tests.llm.samples import CONFLICTING_COLUMN_NAMES

hypothesis.settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory for (doc_id, text[, source]) rows that adds conflicting columns."""

    def create_documents_df(rows):
        records = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
        df = frame(
            "doc_id long, text string, lang string, source string, n_chars long",
            *records,
        )
        return df.repartition(3).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
        )

    return create_documents_df


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Lower the bucket size and fan-out so small inputs need many batches, buckets and hops."""
    monkeypatch.setattr(packets, "ENTRIES_PER_BUCKET", 400)
    monkeypatch.setattr(packets, "FAN_OUT", 5)
