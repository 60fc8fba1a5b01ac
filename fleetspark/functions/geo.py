"""Geodesic distance expressions, evaluated inside Spark.

* ``haversine_m``: great-circle distance on a sphere of mean Earth radius.
* ``vincenty_m``: Vincenty's inverse solution on the WGS-84 ellipsoid
  (T. Vincenty, Survey Review 23(176), 1975), iterated to convergence
  (|change| < 1e-12) with a step limit; null where it does not converge.

The great-circle distance is a plain column expression and runs in generated
code.  Vincenty's solution is an open-ended iteration, so it runs as numpy
over Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark import config

CONVERGENCE = 1e-12


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = config.MEAN_EARTH_RADIUS_M) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    d = F.pow(F.sin(dlat * 0.5), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon * 0.5), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(d))


def vincenty_m_arrays(lat1, lon1, lat2, lon2, max_iterations: int = 200):
    """Vincenty's inverse solution on WGS-84 for numpy arrays of degrees; metres.

    Identical fixes give 0; pairs that have not converged after
    ``max_iterations`` steps (nearly antipodal points) and pairs with a
    missing coordinate give NaN.
    """
    import numpy as np

    a = config.WGS84_A
    f = 1.0 / config.WGS84_INV_F
    b = (1.0 - f) * a
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    u1 = np.arctan((1.0 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1.0 - f) * np.tan(np.radians(lat2)))
    big_l = np.radians(lon2) - np.radians(lon1)
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    done = np.zeros(lam.shape, dtype=bool)
    out = np.full(lam.shape, np.nan)
    same = (lat1 == lat2) & (lon1 == lon2)
    out[same] = 0.0
    done |= same | np.isnan(lam) | np.isnan(u1) | np.isnan(u2)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iterations):
            act = ~done
            if not act.any():
                break
            sl, cl = np.sin(lam[act]), np.cos(lam[act])
            s1, c1, s2, c2 = su1[act], cu1[act], su2[act], cu2[act]
            sin_sigma = np.sqrt((c2 * sl) ** 2 + (c1 * s2 - s1 * c2 * cl) ** 2)
            cos_sigma = s1 * s2 + c1 * c2 * cl
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, c1 * c2 * sl / sin_sigma)
            cos_sq_alpha = 1.0 - sin_alpha ** 2
            cos2sm = np.where(cos_sq_alpha == 0, 0.0, cos_sigma - 2.0 * s1 * s2 / cos_sq_alpha)
            c = f / 16.0 * cos_sq_alpha * (4.0 + f * (4.0 - 3.0 * cos_sq_alpha))
            prev = lam[act]
            new = big_l[act] + (1.0 - c) * f * sin_alpha * (
                sigma + c * sin_sigma * (cos2sm + c * cos_sigma * (-1.0 + 2.0 * cos2sm ** 2)))
            conv = (np.abs(new - prev) < CONVERGENCE) | (sin_sigma == 0)
            lam[act] = np.where(sin_sigma == 0, prev, new)
            idx = np.flatnonzero(act)[conv]
            if idx.size:
                s_sin, s_cos, s_sig = sin_sigma[conv], cos_sigma[conv], sigma[conv]
                csa, c2m = cos_sq_alpha[conv], cos2sm[conv]
                u_sq = csa * (a * a - b * b) / (b * b)
                big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
                big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
                d_sigma = big_b * s_sin * (c2m + big_b / 4.0 * (
                    s_cos * (-1.0 + 2.0 * c2m ** 2)
                    - big_b / 6.0 * c2m * (-3.0 + 4.0 * s_sin ** 2) * (-3.0 + 4.0 * c2m ** 2)))
                out[idx] = np.where(s_sin == 0, 0.0, b * big_a * (s_sig - d_sigma))
                done[idx] = True
    return out


def vincenty_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, max_iterations: int = 200) -> Column:
    """WGS-84 geodesic distance in metres between two fixes (Vincenty's inverse solution).

    The iteration runs vectorised over Arrow batches (a Pandas UDF): the
    solution is an open-ended loop that Spark's expression language cannot
    state without unrolling it.  Null where it does not converge.
    """
    return F.nanvl(_vincenty_udf(max_iterations)(lat1, lon1, lat2, lon2), F.lit(None).cast("double"))


def _as_array(s: pd.Series):
    return s.to_numpy("float64", na_value=float("nan"))


def _vincenty_udf(max_iterations: int):
    @F.pandas_udf("double")
    def vincenty(la1: pd.Series, lo1: pd.Series, la2: pd.Series, lo2: pd.Series) -> pd.Series:
        return pd.Series(vincenty_m_arrays(_as_array(la1), _as_array(lo1), _as_array(la2), _as_array(lo2),
                                           max_iterations))

    return vincenty
