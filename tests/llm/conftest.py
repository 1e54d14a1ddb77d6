"""Fixtures for the corpus operator tests."""

import pytest

from tests.support import session_setting
from tonesieve.llm import runtime


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force every join onto the shuffle and salting code paths used for large tables and hot keys."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(runtime, "ROWS_PER_SALT", 2)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
