"""Revenue and rps statistics over additive moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cpm_revenue(cpm_sum: Column) -> Column:
    """Summed cpm rounded half away from zero, in currency units (cpm / 1e7); 0 if NULL."""
    return F.coalesce(F.round(cpm_sum, 0), F.lit(0.0)) / F.lit(1e7)


def rps_columns(n: Column, revenue: Column, revenue_sq: Column) -> dict[str, Column]:
    """rps per 1,000 sessions, its standard error and z-score.

    With m = revenue / n and q = revenue_sq / n: rps = 1000 m,
    rps_std = 1000 sqrt((q - m^2) / n) (0 when q < m^2), z = rps / rps_std (0 when rps_std is 0).
    """
    nd = n.cast("double")
    m = F.try_divide(revenue, nd)
    q = F.try_divide(revenue_sq, nd)
    var = q - m * m
    rps = F.lit(1000.0) * m
    rps_std = F.when(var < 0, F.lit(0.0)).otherwise(F.lit(1000.0) * F.sqrt(F.try_divide(var, nd)))
    z = F.when(rps_std == 0, F.lit(0.0)).otherwise(F.try_divide(rps, rps_std))
    return {"rps": rps, "rps_std": rps_std, "rps_z_score": z}
