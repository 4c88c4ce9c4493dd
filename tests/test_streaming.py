import datetime as dt
import os
import random
import tempfile

import pytest

from mercatus.plans import inbound as I
from mercatus.streaming import receiving as SR


def _land(spark, folder, name, df):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _fetches(batches, orders, per_batch):
    """Made-up fetches in batches: (order, updated minute, fetched minute, status), stale and repeated ones among them."""
    rng, minute = random.Random(5), 0
    out = []
    for _ in range(batches):
        out.append([])
        for _ in range(per_batch):
            minute += 1
            out[-1].append((f"O{rng.randrange(orders)}", max(0, minute - rng.randrange(60)), minute,
                            rng.choice(["Pending", "Unshipped", "Shipped", " ", "\u2003", None])))
        # some are delivered late, after documents fetched later
        out[-1] += [(o, u + 40, f - 50, s) for o, u, f, s in out[-1][:5]]
    return out


def _walk(batches):
    """Changes expected from the fetches, one document after the other."""
    start, known, changes = dt.datetime(2026, 6, 1), {}, []
    for batch in batches:
        for order, updated, _, status in sorted(batch, key=lambda f: (f[2], f[1])):
            newest, current, seq = known.get(order, (-1, None, 0))
            if updated <= newest:
                continue
            if status and status.strip() and status != current:
                seq += 1
                changes.append((1, order, seq, current, status, start + dt.timedelta(minutes=updated)))
                current = status
            known[order] = (updated, current, seq)
    return sorted(changes, key=str)


def test_received_moves_equal_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    moves = sorted(map(tuple, SR.receiving_stream(spark, base).collect()))
    assert moves == sorted(map(tuple, I.receiving_deltas(spark, base).select(*SR.MOVE_SCHEMA.names).collect())) != []
