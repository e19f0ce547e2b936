-- Batches with their payload as text. Bytes that UTF-8 never uses become U+FFFD.
SELECT *,
       decode(regexp_replace(data::VARCHAR, '\\x(C[01]|F[5-9A-F])', '\\xEF\\xBF\\xBD', 'g')::BLOB,
              'replace') AS payload
FROM mail_batches
