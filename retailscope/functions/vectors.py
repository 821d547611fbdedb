"""Distance expressions for points held as separate double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_centre(point: list[Column], centres: Column, coords: list[str], id_field: str = "cluster") -> Column:
    """Nearest centre as ``struct(d2, cluster)``; ties go to the lower cluster number.

    ``centres`` is an array of structs holding ``id_field`` and the coordinate
    fields ``coords``; it is usually a scalar subquery over a small model
    table, so the whole assignment stays inside one codegen stage.
    """

    def squared(c):
        total = None
        for p, name in zip(point, coords):
            term = (p - c[name]) * (p - c[name])
            total = term if total is None else total + term
        return F.struct(total.alias("d2"), c[id_field].alias("cluster"))

    return F.array_min(F.transform(centres, squared))
