"""Scored sets: generations, expiry, time buckets and grouped store writes."""

from __future__ import annotations

import datetime as dt
import pathlib
import random

import pandas as pd
import pytest
from kiln.plans import scored_sets as jobs

SCHEMA = "key string, member string, score double, ts timestamp, seq long, ttl_seconds long"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(s: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def _writes(spark, rows):
    return spark.createDataFrame(
        [(k, m, sc, _at(t), seq, ttl) for k, m, sc, t, seq, ttl in rows], SCHEMA)


EXAMPLE = [("k", "a", 1.0, 0, 1, 10), ("k", "b", 2.0, 5, 2, 10),
           ("k", "a", 3.0, 8, 3, 10), ("k", "c", 4.0, 30, 4, 10)]


def _replay(rows, as_of):
    """Apply writes one by one, as a keyed store with expiry would."""
    live = {}
    for k, m, sc, t, seq, ttl in sorted(
            (r for r in rows if r[2] is not None and r[3] <= as_of), key=lambda r: (r[0], r[3], r[4])):
        members, exp, last_seq = live.get(k, ({}, None, None))
        if exp is not None and t >= exp and seq != last_seq:
            members = {}
        members = dict(members)
        members[m] = sc
        live[k] = (members, t + ttl, seq)
    return {(k, m): (sc, exp) for k, (mem, exp, _) in live.items() if as_of < exp
            for m, sc in mem.items()}


def _piece_writer(folder):
    def write(group, piece, rows):
        rows.to_json(f"{folder}/{group}-{piece}.json", orient="records", lines=True)
    return write


def _pieces(folder):
    return [pd.read_json(path, lines=True) for path in sorted(pathlib.Path(folder).glob("*.json"))]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_store_content_equals_the_snapshot_on_any_path(spark, sf_dir, scratch_dir, scheme):
    store = f"{scheme}{scratch_dir}/store-{scheme.strip(':') or 'plain'}"
    back = jobs.scored_set_batch_write(spark, sf_dir, store=store)
    live = jobs.scored_set_snapshot(spark, sf_dir)
    assert back.count() == live.count() > 0
    assert back.exceptAll(live).isEmpty()
