"""Fixtures of the corpus tests: the tables that hold documents and pages."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
