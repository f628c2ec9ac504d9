"""School-district boundaries as typed geometry rows.

Each district row holds GeoJSON geometry text. Polygons and multipolygons are
parsed into one nested array shape, ``parts → rings → vertices → [x, y]``
(a Polygon is a single part), and brought to longitude/latitude degrees:
no crs or EPSG:4326 keeps the values, EPSG:3857 metres are unprojected from
the Web Mercator sphere, and any other crs fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.fields import MERCATOR_RADIUS

GEOMETRY_TYPE = "array<array<array<array<double>>>>"
DEGREES_CRS = ["EPSG:4326"]
MERCATOR_CRS = ["EPSG:3857"]


def parse_geometry(text) -> F.Column:
    """GeoJSON Polygon or MultiPolygon text to parts/rings/vertices."""
    gtype = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    as_multi = F.when(gtype == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))) \
        .when(gtype == "MultiPolygon", coords)
    return F.from_json(as_multi, GEOMETRY_TYPE)


def mercator_to_degrees(geometry) -> F.Column:
    """Unproject every EPSG:3857 vertex to [lon, lat] degrees."""
    r = F.lit(MERCATOR_RADIUS)
    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.array(F.degrees(v[0] / r), F.degrees(F.atan(F.sinh(v[1] / r)))))))


def to_degrees(geometry, crs) -> F.Column:
    crs = F.col(crs) if isinstance(crs, str) else crs
    return (F.when(crs.isNull() | crs.isin(DEGREES_CRS), geometry)
            .when(crs.isin(MERCATOR_CRS), mercator_to_degrees(geometry))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported district crs: "), crs))
                       .cast(GEOMETRY_TYPE)))


def district_boundaries(school_districts: DataFrame, district_type: str = "Unified") -> DataFrame:
    """Districts of ``district_type`` with degree geometry and shape counts.

    Columns: feature_id, SchoolDistrictName, part_count, ring_count, geometry.
    The label is DistrictName, or the first column when that is absent.
    """
    name_col = "DistrictName" if "DistrictName" in school_districts.columns \
        else school_districts.columns[0]
    geom = to_degrees(parse_geometry(F.col("geometry")), "crs")
    kept = school_districts.filter(F.col("DistrictType") == district_type)
    return (kept.select("feature_id", F.col(name_col).cast("string").alias("SchoolDistrictName"),
                        geom.alias("geometry"))
            .select("feature_id", "SchoolDistrictName",
                    F.size("geometry").cast("int").alias("part_count"),
                    F.aggregate(F.transform("geometry", lambda p: F.size(p)), F.lit(0),
                                lambda a, b: a + b).cast("int").alias("ring_count"),
                    "geometry"))
