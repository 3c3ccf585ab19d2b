-- One row per element of each current record, with its value also unwrapped as "uri".
SELECT * EXCLUDE (e), lower(e.name) AS element_name, e.value AS value, e.md5sum AS md5sum,
       e.size AS size_text, try_cast(regexp_extract(e.size, '^[0-9]{1,18}$') AS BIGINT) AS size,
       starts_with(e.value, '<![CDATA[') AS wrapped,
       if(wrapped, regexp_replace(e.value[10:], '\]\]>$', ''), e.value) AS uri,
       regexp_full_match(element_name, 'data_file[0-9]+') AS is_slot
FROM (SELECT * EXCLUDE (counted, links), unnest(counted) AS e FROM current_records)
