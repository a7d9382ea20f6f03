"""Test the four banding rules at and near their boundaries."""

import math

import pytest

from wearline.functions.bands import (
    HEALTH_STATUS,
    MAINTENANCE_PRIORITY,
    RISK_LEVEL,
    SERVICE_PRIORITY,
)
from wearline.session import create_small_dataframe


@pytest.mark.parametrize(
    ("bands", "members", "outside"),
    [
        (MAINTENANCE_PRIORITY, [(-1, 49.9), (50, 99.9), (100, 1e9)], ()),
        (HEALTH_STATUS, [(-1, 29.9), (30, 69.9), (70, 1e9)], ()),
        (RISK_LEVEL, [(1e-9, 30), (30.1, 70), (70.1, 1e9)], (0, -1)),
        (SERVICE_PRIORITY, [(-0.9, 30), (30.1, 70), (70.1, 1000)], (-1, 1000.1)),
    ],
)
def test_band_boundaries(spark, bands, members, outside):
    expected = [
        (float(rul), name, rank)
        for (rank, name), ruls in zip(bands.ranked(), members)
        for rul in ruls
    ]
    expected += [
        (rul, None, None)
        for rul in (*map(float, outside), None, math.nan, math.inf, -math.inf)
    ]

    rul_df = create_small_dataframe(
        spark, expected, "life double, name string, rank int"
    )

    assert rul_df.select(bands.name_of("life"), bands.rank_of("life")).collect() == [
        row[1:] for row in expected
    ]
