"""High-water marks, incremental appends, per-day backfill and the incremental summary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st
from wagerkit.operators.filters import filter_after_mark

SOURCE = [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (3, dt.date(2024, 1, 2)), (4, dt.date(2024, 1, 3)), (5, None)]


def test_filter_after_mark(spark):
    df = spark.createDataFrame(SOURCE, "id bigint, date date")
    assert sorted(r.id for r in filter_after_mark(df, "date", None).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.id for r in filter_after_mark(df, "date", dt.date(2024, 1, 2)).collect()) == [4]
    assert sorted(r.id for r in filter_after_mark(df, "date", dt.date(2024, 1, 2), overlap_days=1).collect()) == [2, 3, 4]


def _rows(spark):
    return spark.createDataFrame(
        [(i, dt.date(2024, 1, 1 + i % 4)) for i in range(20)] + [(99, dt.date(2024, 1, 2))] * 3,
        "id bigint, load_date date",
    )


leg_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 8)),
        st.one_of(st.none(), st.integers(0, 3)),
        st.sampled_from(["Soccer", "NBA", None, ""]),
        st.one_of(st.none(), st.integers(1, 500)),
        st.integers(1, 4),
    ),
    min_size=1,
    max_size=25,
)
