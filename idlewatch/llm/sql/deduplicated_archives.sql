WITH digested AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
  FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(digest, 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) % 32]
         FOR digit IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM digested
