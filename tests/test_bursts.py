"""Bursts of hashtags against a search over all choices of hours."""

from __future__ import annotations

import math
import random
from itertools import product

from rows import status, statuses
from tagstream.operators.bursts import burst_hours, tag_bursts


def cost(counts, choice):
    """The cost of a choice as the model states it."""
    mean = sum(counts) / len(counts)
    rates = [2 * mean if burst else mean for burst in choice]
    starts = sum(burst and not before for burst, before in zip(choice, (False, *choice)))
    return sum(r - c * math.log(r) for r, c in zip(rates, counts)) + starts * math.log(len(counts))


def test_the_cheapest_choice_of_hours_is_found():
    chance = random.Random(8)
    for _ in range(150):
        counts = [chance.choice([0, 1, 2, 3, 9, 20]) for _ in range(chance.randint(0, 8))] + [chance.randint(1, 20)]
        found = burst_hours(counts)
        best = min(product([False, True], repeat=len(counts)), key=lambda c: (round(cost(counts, c), 9), sum(c)))
        assert abs(cost(counts, found) - cost(counts, best)) < 1e-6 and sum(found) == sum(best)


def test_bursts_name_their_hours_and_count_each_status_once(spark):
    # Made-up posts: one an hour over two days, and a game night of 40 posts in each of two hours.
    rows = [status(i, "#nfl!", f"2017-12-{1 + i // 24:02d} {i % 24:02d}:10:00") for i in range(48)]
    rows += [status(100 + i, "(#NFL) #fun", f"2017-12-01 {20 + i % 2}:30:00") for i in range(80)]
    rows += [rows[-1], status(500, "#NBA", "2017-12-01 00:00:00"), status(501, None), status(502, "#NFLDraft")]
    found = [(r.tag, f"{r.started_at:%d %H:%M}", f"{r.ended_at:%d %H:%M}", r.statuses) for r in tag_bursts(statuses(spark, rows)).collect()]
    assert found == [("#NFL", "01 20:00", "01 22:00", 82)]
    assert tag_bursts(statuses(spark, [])).count() == 0
