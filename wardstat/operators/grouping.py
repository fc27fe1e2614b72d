"""Grouping that treats text values differing only in case as one group.

Spark compares strings byte-wise, and `min(string)` forces a sort-based aggregate. So the
aggregation runs in two levels: first a hash aggregate keyed on the exact values (with map-side
partial aggregation, which also absorbs hot keys), then a second aggregate over that small result
keyed on the case-folded values, which merges the partial figures and picks one spelling per group.
Only mergeable figures (sums, counts, minima, maxima) pass between the levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}

Key = str | tuple[str, Column]


def _key(k: Key) -> tuple[str, Column]:
    return (k, F.col(k)) if isinstance(k, str) else k


def ci_aggregate(
    df: DataFrame,
    keys: Sequence[Key],
    text_keys: Sequence[str],
    aggs: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Group `df` by `keys`, folding the case of the keys named in `text_keys`.

    `aggs` maps an output name to (merge, partial) where partial is an aggregate over the input
    rows and merge is how partials of one folded group combine: 'sum', 'min' or 'max'.
    Each text key shows the smallest of its group's spellings. A null key is a group of its own.
    """
    named = [_key(k) for k in keys]
    names = [n for n, _ in named]
    grouped = df.groupBy(*[c.alias(n) for n, c in named])
    partials = [partial.alias(name) for name, (_, partial) in aggs.items()]
    exact = grouped.agg(*partials) if partials else grouped.count().drop("count")
    folded = [(F.lower(F.col(n)) if n in text_keys else F.col(n)).alias(f"_k_{n}") for n in names]
    merged = exact.groupBy(*folded).agg(
        *[F.min(n).alias(n) for n in names if n in text_keys],
        *[_MERGE[merge](F.col(name)).alias(name) for name, (merge, _) in aggs.items()],
    )
    out = [F.col(n) if n in text_keys else F.col(f"_k_{n}").alias(n) for n in names]
    return merged.select(*out, *aggs.keys())


def ci_distinct_patients(enc: DataFrame, keys: list, text_keys: list, extra: dict) -> DataFrame:
    """Distinct non-null patients per group ignoring case, plus mergeable `extra` figures.

    Level one makes (group, patient) distinct with a hash aggregate shuffled on the patient
    key, which spreads a hot doctor over all partitions; level two counts patients per group.
    Spellings come from a separate aggregate over the distinct exact keys, joined back on the
    folded keys.
    """
    named = [(k, F.col(k)) if isinstance(k, str) else k for k in keys]
    names = [n for n, _ in named]
    folded = [(F.lower(c) if n in text_keys else c).alias(f"_k_{n}") for n, c in named]
    fkeys = [f"_k_{n}" for n in names]
    per_patient = enc.groupBy(*folded, F.col("patient_id").alias("_pid")).agg(
        *[p.alias(name) for name, (_, p) in extra.items()]
    )
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    figures = per_patient.groupBy(*fkeys).agg(
        F.count("_pid").alias("_patients"),
        *[merge[m](name).alias(name) for name, (m, _) in extra.items()],
    )
    spell = ci_aggregate(enc, named, text_keys, {}).select(
        *[(F.lower(n) if n in text_keys else F.col(n)).alias(f"_k_{n}") for n in names],
        *[F.col(n) for n in names if n in text_keys],
    )
    cond = [figures[k].eqNullSafe(spell[k]) for k in fkeys]
    joined = figures.join(spell, cond, "inner")
    out = [spell[n] if n in text_keys else figures[f"_k_{n}"].alias(n) for n in names]
    return joined.select(*out, figures["_patients"], *[figures[n] for n in extra])
