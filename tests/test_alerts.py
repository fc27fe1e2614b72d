"""Follow-up alerts don't depend on the order of arrival, on batches or on restarts."""

import datetime
import random
import tempfile

import pytest

from wardstat.schema import ENCOUNTER_SCHEMA
from wardstat.streaming.aggregates import await_all, encounter_stream
from wardstat.streaming.alerts import followup_alerts, start_followup_alerts

LAST_DAY = datetime.date(2024, 12, 31)


def row(patient, discharged=None, followed=None):
    values = {"patient_id": patient, "diagnosis": "Flu", "doctor": f"Dr. {patient}", "discharge_date": discharged, "followup_date": followed}
    return tuple(values.get(f.name) for f in ENCOUNTER_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_for_any_order_and_with_restarts(spark, seed):
    """Discharges and follow-ups of made-up patients arrive as rows of their own, shuffled, in five runs."""
    rng = random.Random(seed)
    rows, expected = [], set()
    for patient in range(120):
        day = datetime.date(2024, 1, 1) + datetime.timedelta(rng.randint(0, 364))
        delay = rng.choice([None, -5, 0, 29, 30, 31, 90])
        rows.append(row(patient, day))
        if delay is not None:
            rows.append(row(patient, None, day + datetime.timedelta(delay)))
        due = day + datetime.timedelta(30)
        if due < LAST_DAY and (delay is None or delay > 30):
            expected.add((patient, "Flu", f"Dr. {patient}", day, due))
    rows += [row(500, datetime.date(2203, 5, 1)), row(501, None, datetime.date(2203, 5, 1)), row(502), rows[0]]
    rng.shuffle(rows)
    run = tempfile.mkdtemp(prefix="alerts-")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENCOUNTER_SCHEMA)
    for part in [rows[i::4] for i in range(4)] + [[row(None, LAST_DAY)]]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        await_all(start_followup_alerts(encounter_stream(spark, f"{run}/landing"), f"{run}/sink", f"{run}/checkpoint", LAST_DAY))
    assert sorted(tuple(x) for x in followup_alerts(spark, f"{run}/sink").collect()) == sorted(expected)


@pytest.mark.parametrize("doctors", [("Dr. A", "Dr. B"), ("Dr. B", "Dr. A")])
def test_two_discharges_on_one_day_give_the_same_alert_in_any_order(spark, doctors):
    """Made-up rows of one patient that differ in the doctor arrive in two runs."""
    run = tempfile.mkdtemp(prefix="alerts-")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENCOUNTER_SCHEMA)
    day, at = datetime.date(2024, 3, 1), ENCOUNTER_SCHEMA.names.index("doctor")
    for doctor in doctors:
        stay = row(1, day)
        part = [(*stay[:at], doctor, *stay[at + 1 :]), row(None, LAST_DAY)]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        await_all(start_followup_alerts(encounter_stream(spark, f"{run}/landing"), f"{run}/sink", f"{run}/checkpoint", LAST_DAY))
    assert [tuple(x) for x in followup_alerts(spark, f"{run}/sink").collect()] == [(1, "Flu", "Dr. B", day, day + datetime.timedelta(30))]
