"""calmzone: distributed road-zoning analytics on Spark.

The library turns a road-map extract (raw map entities or the point, line and
polygon layers an importer writes) into the road stretches that are candidates
for a 30 km/h limit: residential streets and stretches near schools, care
facilities, playgrounds, zebra crossings or homes, with gaps between zones
closed morphologically. Every step is a DataFrame job: geometry lives in a
struct column, spatial joins are grid-cell equi-joins, and pieces of roads are
intervals along their edges.

Subpackages:

* ``functions`` - column expressions: projections, planar geometry, tag rules.
* ``operators`` - table-in, table-out spatial and entity operators.
* ``sources`` - readers and writers for layers, entity tables and GeoJSON.
* ``plans`` - end-to-end jobs and reports built from the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
