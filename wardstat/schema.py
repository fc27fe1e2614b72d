"""The encounter data model: the stored table's schema and the constants the reports use."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of the stored encounter table, in table order.
ENCOUNTER_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType(), False),
        T.StructField("admit_date", T.DateType(), True),
        T.StructField("discharge_date", T.DateType(), True),
        T.StructField("diagnosis", T.StringType(), True),
        T.StructField("bed_occupancy", T.StringType(), True),
        T.StructField("test", T.StringType(), True),
        T.StructField("doctor", T.StringType(), True),
        T.StructField("followup_date", T.DateType(), True),
        T.StructField("feedback", T.FloatType(), True),
        T.StructField("billing_amount", T.IntegerType(), True),
        T.StructField("health_insurance_amount", T.IntegerType(), True),
    ]
)

ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTER_SCHEMA.fields]

# Free-text columns whose values are grouped ignoring case.
TEXT_COLUMNS = ["diagnosis", "bed_occupancy", "test", "doctor"]

# Longest text each column may hold (characters), as in the stored table's VARCHAR sizes.
MAX_TEXT_LENGTH = {"diagnosis": 50, "bed_occupancy": 20, "test": 50, "doctor": 50}

# Field texts that mean "no value" in a delivered CSV (pandas' default NA tokens).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The five lab tests the crosstab reports count, as (output column, test name); matched ignoring case.
NAMED_TESTS = [
    ("blood_test", "Blood Test"),
    ("mri", "MRI"),
    ("ct_scan", "CT SCAN"),
    ("x_ray", "X-RAY"),
    ("ultrasound", "Ultrasound"),
]

# Seasons by admission month. December counts in the winter of its own calendar year.
SEASONS = [
    ("Winter", [12, 1, 2]),
    ("Summer", [3, 4, 5]),
    ("Monsoon", [6, 7, 8]),
    ("Autumn", [9, 10, 11]),
]

# Date layouts a delivered file may use: ISO, and US month/day/year without zero padding.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]

TOP_RATING = 5.0
FOLLOWUP_DAYS = 30
TOP_K = 5
