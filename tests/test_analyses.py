"""Trend breaks, percentiles from summaries and links between double entries, against plain versions."""

import datetime
import random
import tempfile

import numpy as np
import pytest

from wardstat.plans.duplicates import link_duplicate_stays, link_quality
from wardstat.plans.percentiles import stay_and_billing_percentiles, write_monthly_sketches
from wardstat.plans.trends import admission_trend_breaks, cheapest_cuts
from wardstat.schema import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA
from wardstat.sources.tables import read_encounters


def cost(x, starts, penalty):
    parts = np.split(x, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1)


def exhaustive(x, least, penalty):
    """The least cost of all cuttings, by trying every last stretch."""
    best = {0: -penalty}
    for end in range(1, len(x) + 1):
        found = [best[s] + ((x[s:end] - x[s:end].mean()) ** 2).sum() + penalty for s in best if end - s >= least]
        if found:
            best[end] = min(found)
    return best[len(x)]


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_cuts(seed):
    rng = np.random.default_rng(seed)
    n, least = int(rng.integers(8, 160)), int(rng.integers(1, 8))
    x = rng.poisson(np.repeat(rng.integers(0, 12, 10), n // 10 + 1)[:n])
    penalty = float(rng.choice([0, 1, 10, 100]))
    starts = cheapest_cuts(x, least, penalty)
    assert starts[0] == 0 and min(np.diff([*starts, n])) >= least
    assert cost(x, starts, penalty) == pytest.approx(exhaustive(x, least, penalty), abs=1e-6)


def test_trend_breaks_cover_the_span(spark, data_dir):
    enc = read_encounters(spark, f"{data_dir}/odd")
    span = datetime.date(2022, 1, 1), datetime.date(2024, 12, 31)
    found = admission_trend_breaks(enc, *span).toPandas().sort_values("first_day")
    admitted = enc.where(enc.admit_date.between(*span)).count()
    assert found["admissions"].sum() == admitted
    for _, rows in found.groupby("diagnosis", dropna=False):
        days = [(b - a).days + 1 for a, b in zip(rows["first_day"], rows["last_day"])]
        assert rows["first_day"].iloc[0] == span[0] and rows["last_day"].iloc[-1] == span[1]
        assert sum(days) == 1096 and min(days) >= 28


@pytest.mark.parametrize("span", [("2023-01", "2023-12"), ("2022-05", "2022-05"), ("2022-01", "2024-12"), ("1999-01", "1999-02")])
def test_percentiles_from_summaries(spark, data_dir, span):
    enc = read_encounters(spark, f"{data_dir}/sf0.01")
    folder = tempfile.mkdtemp(prefix="sketches-") + "/months"
    write_monthly_sketches(enc, folder)
    rows = enc.toPandas()
    month = rows["admit_date"].map(lambda x: x.strftime("%Y-%m") if x is not None and x == x else "")
    rows = rows[(month >= span[0]) & (month <= span[1])]
    found = stay_and_billing_percentiles(spark.read.parquet(folder), *span).collect()
    assert len(found) == rows["diagnosis"].str.lower().nunique(dropna=False)
    for x in found:
        own = rows[rows["diagnosis"].isna() if x.diagnosis is None else rows["diagnosis"].str.lower() == x.diagnosis.lower()]
        stays = np.array([(b - a).days for a, b in zip(own["admit_date"], own["discharge_date"]) if b is not None and b == b])
        bills = own["billing_amount"].dropna().to_numpy()
        for values, count, points in ((stays, x.stays, (x.median_stay, x.p90_stay)), (bills, x.bills, (x.median_billing, x.p90_billing))):
            assert count == len(values)
            for p, v in zip((0.5, 0.9), points):
                assert (v is None) == (not len(values))
                if len(values):
                    assert (values < v).mean() <= p + 0.01 and (values <= v).mean() >= p - 0.01


def test_double_entries(spark):
    """Made-up stays: some stored twice with up to two values changed, one changed in three, and some mostly empty."""
    rng = random.Random(6)

    def stay():
        admitted = datetime.date(2023, 1, 1) + datetime.timedelta(rng.randint(0, 600))
        left = admitted + datetime.timedelta(rng.randint(0, 9))
        bill = rng.randint(1000, 90_000)
        return [admitted, left, rng.choice(["Flu", "Malaria"]), rng.choice(["ICU", "General"]), "MRI", f"Dr. {rng.randint(0, 40)}", left + datetime.timedelta(rng.randint(1, 60)), float(rng.randint(1, 5)), bill, bill // 2]

    def changed(values, places):
        other = list(values)
        for i in places:
            other[i] = other[i] + datetime.timedelta(2) if isinstance(other[i], datetime.date) else f"{other[i]}x" if isinstance(other[i], str) else other[i] + 1
        return other

    rows, pairs = [], set()
    for i in range(400):
        values = stay()
        rows.append((i + 1, *values))
        if i % 4 == 0:
            rows.append((10_000 + i, *changed(values, rng.sample(range(10), rng.randint(0, 2)))))
            pairs.add((10_000 + i, i + 1))
    rows.append((20_000, *changed(rows[1][1:], [0, 6, 8])))
    rows += [(30_000 + i, *[None] * 10) for i in range(150)]
    table = spark.createDataFrame([tuple(x) for x in rows], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENCOUNTER_SCHEMA)).select(*ENCOUNTER_COLUMNS)
    links = link_duplicate_stays(table)
    assert {tuple(x) for x in links.collect()} == pairs
    assert tuple(link_quality(links, links).first()) == (1.0, 1.0)
    assert link_duplicate_stays(table.limit(0)).count() == 0
