-- feature_bounds
SELECT shape_id,
       list_min(list_transform(flatten(flatten(geometry.coordinates)), lambda v: v[1])) AS min_lon,
       list_min(list_transform(flatten(flatten(geometry.coordinates)), lambda v: v[2])) AS min_lat,
       list_max(list_transform(flatten(flatten(geometry.coordinates)), lambda v: v[1])) AS max_lon,
       list_max(list_transform(flatten(flatten(geometry.coordinates)), lambda v: v[2])) AS max_lat
FROM precinct_shapes
