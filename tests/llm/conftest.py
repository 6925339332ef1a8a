"""The Spark session of the corpus tests; all texts in them are made up."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from eventlab.session import checkpoint_root


@pytest.fixture(scope="session")
def spark(spark):
    checkpoint_root(spark)
    return spark
