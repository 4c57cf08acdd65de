-- Delivered names, decoded once if their characters are the bytes of valid UTF-8.
WITH as_bytes AS (
    SELECT line_no, name AS delivered,
           CASE WHEN regexp_full_match(name, '[\x00-\xFF]+') THEN unhex(array_to_string(
               [printf('%02x', unicode(letter)) FOR letter IN regexp_extract_all(name, '(?s).')], ''
           )) END AS bytes
    FROM installation_feed
)
SELECT line_no, coalesce(try(decode(bytes)), delivered) AS name,
       name IS DISTINCT FROM delivered AS repaired
FROM as_bytes
