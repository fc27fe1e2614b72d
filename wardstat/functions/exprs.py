"""Column expressions shared by the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.schema import FOLLOWUP_DAYS, SEASONS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Case-folded form of a text value: values with equal folds form one group."""
    return F.lower(col(c))


def month_key(d: str | Column) -> Column:
    """A date as 'yyyy-MM'; null for a null date."""
    return F.date_format(col(d), "yyyy-MM")


def admit_year(d: str | Column = "admit_date") -> Column:
    return F.year(col(d)).cast("int")


def season_of(d: str | Column = "admit_date", seasons=SEASONS) -> Column:
    """Season name of a date's month; null for a null date."""
    m = F.month(col(d))
    expr = None
    for name, months in seasons:
        expr = (F if expr is None else expr).when(m.isin(months), F.lit(name))
    return expr


def followup_status(d: str | Column = "followup_date") -> Column:
    return F.when(col(d).isNotNull(), F.lit("Followup present")).otherwise(F.lit("No Followup"))


def stay_days() -> Column:
    """Signed length of stay in days; null when either date is null."""
    return F.datediff(F.col("discharge_date"), F.col("admit_date"))


def followup_delay() -> Column:
    """Signed days from discharge to follow-up; null when either date is null."""
    return F.datediff(F.col("followup_date"), F.col("discharge_date"))


def net_amount() -> Column:
    """Uninsured part of a bill, in 64-bit; null when either amount is null."""
    return F.col("billing_amount").cast("long") - F.col("health_insurance_amount").cast("long")


def rating_hundredths(c: str | Column = "feedback") -> Column:
    """A rating as whole hundredths, so that rating sums are exact integers."""
    return F.round(col(c).cast("decimal(18,4)") * 100).cast("long")


def count_where(pred: Column) -> Column:
    """Rows where the predicate is true; a null predicate counts as false."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def text_equals(c: str | Column, value: str) -> Column:
    """Equality ignoring case, spaces significant."""
    return fold(c) == F.lit(value.lower())


def exact_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places` decimals, computed exactly.

    Works on integers through 38-digit decimals: the quotient is floor((|n|*2*10^p + d) / 2d)
    with an exact remainder, so no intermediate rounding can move a tie. Null when either side
    is null or den is 0. Returned as a double.
    """
    scale = 10**places
    n = col(num).cast("decimal(38,0)")
    d = F.nullif(col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    a = F.abs(n) * F.lit(2 * scale).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(scale))


def percent(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """100 * num / den as an exact ratio."""
    return exact_ratio(col(num).cast("decimal(38,0)") * 100, den, places)


def late_delay(days: int = FOLLOWUP_DAYS) -> Column:
    return followup_delay() > F.lit(days)


def early_delay(days: int = FOLLOWUP_DAYS) -> Column:
    return followup_delay() < F.lit(days)
