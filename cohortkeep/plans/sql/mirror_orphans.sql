SELECT filename AS location, min(manifest_uri) AS manifest_uri, count(*) AS n_lines,
       max(size) AS size
FROM scan_checksum_manifests ANTI JOIN mirror_locations m ON filename = m.location
GROUP BY filename
