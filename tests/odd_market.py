"""A small market dataset that exercises every cleaning rule."""

import random

from tests.builders import at, quote

NAMES = {item_id: f"item {item_id % 5}" for item_id in range(1, 12)} | {2: None}


def make_edge_case_quotes() -> list[tuple]:
    """Build quotes with an outage, duplicates, nulls, a late-starting item and an hour of only price spikes."""
    rng = random.Random(7)
    hours = [*range(9, 60), *range(80, 140)]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def sample_price(hour):
        return rng.uniform(90, 110) * (
            50 if hour in (30, 139) or rng.random() < 0.01 else 1
        )

    rows = [
        (
            item_id,
            at(hour),
            sample_price(hour),
            maybe_null(10**6),
            maybe_null(sample_price(hour)),
            maybe_null(hour),
        )
        for item_id in range(8)
        for hour in hours
        if rng.random() > 0.025
    ]
    rows += [
        (8, at(hour), 100.0, 10**6, None, None) for hour in hours[3:-1] if hour != 30
    ]
    rows += [quote(9, hour) for hour in (2, 70, 150)]
    rows += [quote(10, hour, volume=1) for hour in range(160)]
    return rows + rows[::3]
