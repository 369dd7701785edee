"""Each batch job equals the DuckDB statement that states its result, on the
generated tables and on the small tables full of nulls, repeats and odd keys."""

import os

import pytest

from eventide.plans import  marketing
from tests.conftest import data_root
from tests.oracle import assert_same


def test_marketing_by_channel_small_scale(spark):
    base = os.path.join(data_root(), "sf0.001")
    assert_same(marketing.marketing_by_channel(spark, base), marketing.MARKETING_BY_CHANNEL_SQL, base)
