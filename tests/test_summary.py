"""The betting summary on a small hand-built table with every edge case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.legs_small import AS_OF, legs_small
from wagerkit.sources.sampling import sample_recent


def test_sample_recent_caps(spark):
    legs = legs_small(spark)
    assert sample_recent(legs, "bet_placed_local_ts", AS_OF, 7, None).count() == 7
    assert sample_recent(legs, "bet_placed_local_ts", AS_OF, 7, 0).count() == 0
    assert sample_recent(legs, "bet_placed_local_ts", AS_OF, 7, 3).count() == 3
