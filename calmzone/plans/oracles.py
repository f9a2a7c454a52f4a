"""Reference SQL for the queries whose result plain SQL can state.

Each constant is a DuckDB statement over the input tables registered as
views under their table names; tests compare the Spark job with it.
"""

from __future__ import annotations

# Low-speed test of a written limit: ASCII digits at most 30, or a zone/walk value.
_LOW = (
    "coalesce((regexp_full_match(ms, '[0-9]+') and try_cast(ms as decimal(38,0)) <= 30)"
    " or ms in ('DE:zone:30', 'DE:zone:20', 'DE:zone:10', 'walk'), false)"
)

ROAD_ELIGIBILITY_SQL = f"""
with l as (select fid, highway, tags['maxspeed'] as ms from osm_lines)
select fid, highway, ms as maxspeed,
       coalesce(highway in ('residential', 'primary', 'secondary', 'tertiary'), false) as class_ok,
       {_LOW} as low_speed,
       coalesce(highway in ('residential', 'primary', 'secondary', 'tertiary'), false) and not {_LOW} as eligible
from l
"""

MAXSPEED_VALUE_COUNTS_SQL = f"""
with l as (select highway, tags['maxspeed'] as ms from osm_lines
           where highway in ('residential', 'primary', 'secondary', 'tertiary'))
select highway, ms as maxspeed, count(*) as n_roads, {_LOW} as low_speed
from l group by highway, ms
"""

LATEST_ENTITIES_SQL = """
with a as (
  select 'node' as kind, id, version, changeset, ts from osm_nodes
  union all select 'way', id, version, changeset, ts from osm_ways
  union all select 'relation', id, version, changeset, ts from osm_relations)
select kind, id, max(version) as version,
       arg_max(changeset, version) as changeset, arg_max(ts, version) as ts,
       count(*) as rows_seen, count(distinct version)::int as versions_seen
from a group by kind, id
"""

PICK_QUALITY_SQL = """
with p as (
  select pick_id, count(*) as n, any_value(clicked_at) as clicked_at, any_value(received_at) as received_at,
         any_value(lon) as lon, any_value(lat) as lat
  from map_picks group by pick_id)
select cast(timezone('UTC', clicked_at) as date) as day,
       count(*) as n_picks,
       count(*) filter (where n > 1) as n_retried,
       count(*) filter (where epoch_us(received_at) - epoch_us(clicked_at) > 3600000000) as n_late,
       count(*) filter (where lon is null or lat is null) as n_no_position,
       count(*) filter (where lon is not null and lat is not null
                        and (lat < -90 or lat > 90 or lon < -180 or lon > 180)) as n_bad_position
from p group by 1
"""

ORACLE_SQL = {
    "road_eligibility": ROAD_ELIGIBILITY_SQL,
    "maxspeed_value_counts": MAXSPEED_VALUE_COUNTS_SQL,
    "latest_entities": LATEST_ENTITIES_SQL,
    "pick_quality": PICK_QUALITY_SQL,
}
