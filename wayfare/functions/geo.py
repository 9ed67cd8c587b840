"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for vehicle mileage, in kilometres.
EARTH_RADIUS_KM = 6378.137
# Earth radius used for station neighbourhoods, in metres.
EARTH_RADIUS_M = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine(lat1, lon1, lat2, lon2, radius: float) -> Column:
    """Haversine distance between two points given in degrees."""
    la1, lo1 = F.radians(_col(lat1).cast("double")), F.radians(_col(lon1).cast("double"))
    la2, lo2 = F.radians(_col(lat2).cast("double")), F.radians(_col(lon2).cast("double"))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))
