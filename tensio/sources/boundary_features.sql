-- One row per feature of every boundary FeatureCollection.
WITH f AS (
    SELECT file_name, unnest(json_extract(geojson, '$.features[*]')) AS feat
    FROM boundary_files
)
SELECT file_name,
       feat ->> '$.properties.code' AS code,
       feat ->> '$.properties.nom' AS nom,
       feat ->> '$.geometry.type' AS geometry_type,
       CAST(feat -> '$.geometry' AS VARCHAR) AS geometry
FROM f
