-- The distinct links between two different roads.
SELECT DISTINCT from_road_id, to_road_id FROM road_links WHERE from_road_id <> to_road_id
