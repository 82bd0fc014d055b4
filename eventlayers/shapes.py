"""The built-in preset: three geometric shapes and their areas, and a fourth to add.

Dimensions are whole numbers. Areas are exact: products are taken in 64 bits,
halves are rounded away from zero, and a circle's area is computed in double
precision and rounded away from zero to cents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlayers.spec import SubtypeSpec

FAMILY = "shape"


def _product(a: Column, b: Column) -> Column:
    return (a.cast("long") * b.cast("long")).cast("decimal(20,0)")


def rectangle_area(width: Column, height: Column) -> Column:
    """width × height."""
    return _product(width, height)


def triangle_area(base: Column, height: Column, scale: int = 0) -> Column:
    """base × height ÷ 2, rounded half away from zero to ``scale`` decimals."""
    return F.round(_product(base, height) / F.lit(2), scale)


def circle_area(radius: Column) -> Column:
    """π × radius², in double precision, rounded half away from zero to cents."""
    r = radius.cast("double")
    return F.round(F.pi() * (r * r), 2)


def hexagon_area(side: Column) -> Column:
    """3 × √3 ÷ 2 × side², in double precision, rounded half away from zero to cents."""
    s = side.cast("double")
    return F.round(F.lit(1.5 * math.sqrt(3)) * (s * s), 2)


RECTANGLE = SubtypeSpec(FAMILY, "rectangle", ("width", "height"), rectangle_area,
                        "decimal(10,0)", 10**10)
TRIANGLE = SubtypeSpec(FAMILY, "triangle", ("base", "height"), triangle_area,
                       "decimal(10,0)", 10**10)
CIRCLE = SubtypeSpec(FAMILY, "circle", ("radius",), circle_area, "decimal(10,2)", 10**8)
# Not part of the preset; its events wait in the envelope table until it is registered.
HEXAGON = SubtypeSpec(FAMILY, "hexagon", ("side",), hexagon_area, "decimal(10,2)", 10**8)

# Load order of the split: circle, rectangle, triangle.
SHAPES = (CIRCLE, RECTANGLE, TRIANGLE)


def triangle_with_cents() -> SubtypeSpec:
    """Triangles whose area keeps two decimals instead of a whole number."""
    return TRIANGLE.with_measure(lambda b, h: triangle_area(b, h, 2), "decimal(10,2)", 10**8)
