"""Archive and price jobs without SQL against plain Python over the same Parquet files."""

import datetime as dt
import json
import math
import os
import statistics
import zlib

import pyarrow.parquet as pq
import pytest

from quayside.plans import hotels


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def files(base, suffix):
    rows = pq.read_table(os.path.join(base, "archive_files.parquet")).to_pylist()
    return [r for r in rows if r["path"].endswith(suffix)]


def parse_lines(content, terminated_only):
    parts = content.decode("utf-8", errors="replace").split("\n")
    if terminated_only or parts[-1] == "":
        parts = parts[:-1]
    out = []
    for p in parts:
        try:
            obj = json.loads(p)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append(obj)
    return out


def test_hotel_approx_median_rank_law(spark, base):
    prices = {}
    for r in pq.read_table(os.path.join(base, "hotel_prices.parquet")).to_pylist():
        if r["price"] is not None and not math.isnan(r["price"]):
            prices.setdefault(r["hotel_id"], []).append(r["price"])
    got = {r.hotel_id: (r.n, r.approx_median) for r in hotels.hotel_price_approx_median(spark, base).collect()}
    assert set(got) == set(prices)
    for hotel, values in prices.items():
        values.sort()
        n, m = got[hotel]
        assert n == len(values)
        target, slack = math.ceil(n / 2), math.ceil(n / 1000)
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert any(abs(rank - target) <= slack for rank in ranks)
