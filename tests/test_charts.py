"""Chart revisions, cleaned charts, fading scores, repairs, movers and frequent items of streams. Payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from freqboard.functions.buckets import bucket
from freqboard.operators.signed_sketch import item_sign
from freqboard.plans import range_boards
from freqboard.sources.store import StateStore

NOON = dt.datetime(2026, 3, 2, 12)
HISTORY = "batch_id long, item string, cnt long"


@pytest.fixture
def store(spark, tmp_path):
    return StateStore(spark, str(tmp_path / "store"))


def test_signed_uploads_count_once(spark, store):
    uploads = spark.createDataFrame([(1, "a", 5), (2, "a", -7), (3, None, 9)], "upload_id long, item string, plays long")
    for part in (uploads.limit(1), uploads, uploads):
        range_boards.add_signed_uploads(part, store, 50, 3)
    assert {abs(r.cnt) for r in range_boards.stored_signed_cells(store, 50, 3).collect()} == {2}
    with pytest.raises(ValueError, match="dimensions"):
        range_boards.stored_signed_cells(store)
    items = spark.range(200).select(F.col("id").cast("string").alias("item"))
    signs = items.select(item_sign(F.col("item"), F.lit(2)).alias("s"), bucket(F.col("item"), F.lit(7), 2).alias("b")).collect()
    assert all(r.s == (1 if r.b == 0 else -1) for r in signs) and len({r.s for r in signs}) == 2
