"""Trend reports on small made-up encounters with awkward rows, checked against brute force."""

import datetime as dt
from collections import defaultdict

from wardstat.plans import trends
from wardstat.schema import ENCOUNTER_SCHEMA

D = dt.date


def _enc(spark, rows):
    full = [
        (pid, a, d, dx, bed, None, doc, fu, None, None, None)
        for pid, a, d, dx, bed, doc, fu in rows
    ]
    return spark.createDataFrame(full, ENCOUNTER_SCHEMA)


# Made-up stays: case variants of one bed type, a same-day stay, a discharge before admission,
# missing dates, a null bed type and a gap with no one in the bed.
STAYS = [
    (1, D(2024, 1, 1), D(2024, 1, 3), "Flu", "Private", "Dr A", D(2024, 1, 10)),
    (2, D(2024, 1, 2), D(2024, 1, 2), "flu", "PRIVATE", "dr a", D(2024, 2, 1)),
    (3, D(2024, 1, 5), D(2024, 1, 6), "Malaria", "private", "Dr B", D(2024, 1, 4)),
    (4, D(2024, 1, 9), D(2024, 1, 7), "Malaria", "Private", "Dr B", None),
    (5, None, D(2024, 1, 7), "Typhoid", "General", "Dr B", None),
    (6, D(2024, 1, 4), None, "Typhoid", "General", None, None),
    (7, D(2024, 1, 1), D(2024, 1, 2), None, None, "Dr A", D(2024, 2, 1)),
    (8, D(2024, 1, 3), D(2024, 1, 4), None, "General", "Dr A", None),
]


def _brute_occupancy(rows):
    covered = defaultdict(lambda: defaultdict(int))
    for _, a, d, _, bed, _, _ in rows:
        if a is None or d is None or d < a:
            continue
        key = bed.lower() if bed is not None else None
        day = a
        while day <= d:
            covered[key][day] += 1
            day += dt.timedelta(days=1)
    out = {}
    for key, days in covered.items():
        day, last = min(days), max(days)
        while day <= last:
            out[(key, day)] = days.get(day, 0)
            day += dt.timedelta(days=1)
    return out


def test_bed_occupancy_levels_match_day_by_day_count(spark):
    got = trends.bed_occupancy_levels(_enc(spark, STAYS)).collect()
    as_map = {
        (r["bed_occupancy"].lower() if r["bed_occupancy"] is not None else None, r["day"]): r["occupied_beds"]
        for r in got
    }
    assert len(as_map) == len(got)
    assert as_map == _brute_occupancy(STAYS)
    # The private beds are empty on 4 January, between two stays.
    assert as_map[("private", D(2024, 1, 4))] == 0
    assert {r["bed_occupancy"] for r in got if r["bed_occupancy"] and r["bed_occupancy"].lower() == "private"} == {"PRIVATE"}


def test_followup_delay_bands_cover_every_known_delay(spark):
    got = {
        (r["diagnosis"] or "").lower(): r.asDict()
        for r in trends.followup_delay_distribution(_enc(spark, STAYS)).collect()
    }
    assert got["flu"]["total_followups"] == 2
    assert got["flu"]["within_window"] == 1 and got["flu"]["on_window_day"] == 1
    assert got["malaria"]["before_discharge"] == 1
    assert got[""]["on_window_day"] == 1
    assert "typhoid" not in got
    for r in got.values():
        bands = r["before_discharge"] + r["within_window"] + r["on_window_day"] + r["after_window"]
        assert bands == r["total_followups"]


def test_doctor_diagnosis_shares_sum_to_the_doctor(spark):
    got = trends.doctor_diagnosis_mix(_enc(spark, STAYS)).collect()
    by_doc = defaultdict(list)
    for r in got:
        by_doc[(r["doctor"] or "").lower()].append(r)
    assert {k: sum(r["diagnosis_rows"] for r in v) for k, v in by_doc.items()} == {"dr a": 4, "dr b": 3, "": 1}
    for rows in by_doc.values():
        assert len({r["doctor_rows"] for r in rows}) == 1
        assert abs(sum(r["diagnosis_share_percentage"] for r in rows) - 100.0) < 0.02
    flu = [r for r in by_doc["dr a"] if (r["diagnosis"] or "").lower() == "flu"]
    assert len(flu) == 1 and flu[0]["diagnosis_rows"] == 2 and flu[0]["diagnosis_share_percentage"] == 50.0
