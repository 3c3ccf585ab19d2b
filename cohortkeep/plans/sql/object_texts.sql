-- The stored objects with their text, which is null unless the content is UTF-8.
SELECT uri, content, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
FROM stored_objects
