"""Malformed JSON, ties, late history and new checkpoints, on small rows made up here."""

from __future__ import annotations

import gzip
import json
import random
from collections import Counter

import pytest

from encore.functions.time import ntz_to_epoch_millis
from encore.plans.dims import LEVEL_HISTORY, update_level_history
from encore.sources.warehouse import Warehouse


@pytest.mark.parametrize("cut", [1, 2, 3])
def test_level_history_grows_with_deliveries_as_if_loaded_at_once(spark, cut):
    """Deliveries hold late rows and switches within one moment; merging one again changes nothing."""
    pick = random.Random(cut)
    rows = sorted((str(pick.randrange(4)), pick.randrange(40) * 500, pick.randrange(3), pick.choice(["free", "paid"])) for _ in range(160))
    late = [(abs(ts - pick.choice([0, 0, 6000])) // 5000, row) for row in rows for ts in [row[1]]]
    schema = "userId string, ts long, itemInSession long, level string"
    wh, so_far = Warehouse.scratch(spark, "history"), []
    for k in sorted({k for k, _ in late}):
        part = [row for own, row in late if own == k]
        so_far += part
        for _ in range(2):
            update_level_history(wh, spark.createDataFrame(so_far, schema), spark.createDataFrame(part, schema))
    update_level_history(wh, spark.createDataFrame(so_far, schema), spark.createDataFrame([], schema))
    want, last = Counter(), {}
    for user, ts, _, level in sorted(set(rows)):
        if last.get(user, (None,))[0] != level:
            if user in last:
                want[int(user), *last[user], ts] += 1
            last[user] = (level, ts)
    want.update((int(user), *period, None) for user, period in last.items())
    stored = wh.table(LEVEL_HISTORY).select("user_id", "level", ntz_to_epoch_millis("valid_from"), ntz_to_epoch_millis("valid_to"), "is_current").collect()
    assert Counter(tuple(r[:4]) for r in stored) == want
    assert all(r.is_current == (r[3] is None) for r in stored)
