"""Approximate quantiles of paid rates against exact ranks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests import brute
from workledger.plans import reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranks_are_within_two_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    tasks, types = brute._tasks(root), {int(i) for i in brute.read(root, "task_types").id}
    groups = defaultdict(list)
    for r in brute.read(root, "collaborations").itertuples():
        start, _, kind = tasks.get(int(r.task_id), (None, None, None))
        rate = brute._none(r.hourly_rate)
        if rate is None or kind not in types:
            continue
        groups[kind, "all", None].append(rate)
        if start is not None:
            groups[kind, "month", start.replace(day=1)].append(rate)
            groups[kind, "year", start.replace(month=1, day=1)].append(rate)
    found = {(r.type_id, r.period, r.period_start): r for r in reports.typical_rates(spark, root).collect()}
    assert {k: r.rate_count for k, r in found.items()} == {k: len(v) for k, v in groups.items()}
    for key, rates in groups.items():
        for value, share in ((found[key].median_rate, 0.5), (found[key].high_rate, 0.9)):
            assert value in rates
            assert sum(x < value for x in rates) <= (share + 0.02) * len(rates)
            assert sum(x <= value for x in rates) >= (share - 0.02) * len(rates)
