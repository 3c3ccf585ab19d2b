WITH hashed AS (
    SELECT DISTINCT file_remote_path AS uri,
           md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(uri)) AS h,
           h[1:12] || '3' || h[14:16] || translate(h[17], '0123456789abcdef', repeat('89ab', 4))
               || h[18:] AS digits
    FROM listed_files
    WHERE uri IS NOT NULL
)
SELECT uri, digits::UUID::VARCHAR AS file_uuid,
       translate(base64(unhex(digits)), '+/=', '-_') AS slug
FROM hashed
