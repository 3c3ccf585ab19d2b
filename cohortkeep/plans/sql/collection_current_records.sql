SELECT g.collection_id AS requested_collection_id, r.* EXCLUDE (
    response_id, age_pos, row_pos, record_id,
    data_file2, data_file2_location, data_file2_md5sum, data_file2_size)
FROM guid_records r
SEMI JOIN dedup_ignoring_ids USING (response_id, age_pos, row_pos)
JOIN collection_guids g
  ON g.guid = r.guid AND list_contains(string_split(nullif(r.collection_id, ''), ','),
      g.collection_id)
