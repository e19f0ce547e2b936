WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 2], ' ') AS spelt
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM texts)
),
repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([start, start + 1, start + 2]) AS position
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelt) > 1)
    )
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, source, text_key, line,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', '', 'g'),
                          '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT doc_id, source, sha256(text) AS text_key, unnest(string_split(text, chr(10))) AS line
        FROM texts
    )
    WHERE normalised != ''
),
shapes AS (
    SELECT sha256(text) AS text_key,
           length(regexp_replace(array_to_string(words, ''), '[0-9]+', '0', 'g')) AS total,
           list_distinct([
               concat_ws(' ', three[1], three[2], three[3])
               FOR three IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]
           ]) AS spellings
    FROM (SELECT DISTINCT text, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
          FROM texts)
),
holders AS (
    SELECT *, min(text_key) OVER same_line AS first_key
    FROM (SELECT DISTINCT source, normalised, text_key FROM lines)
    WINDOW same_line AS (PARTITION BY source, normalised)
    QUALIFY count(*) OVER same_line > 4
),
frequent AS (
    SELECT source, normalised
    FROM holders
    JOIN shapes AS own ON own.text_key = holders.text_key
    JOIN shapes AS other ON other.text_key = first_key
    GROUP BY source, normalised
    HAVING count(*) - count(*) FILTER (
        own.text_key != first_key
        AND 100 * least(own.total, other.total) >= 80 * greatest(own.total, other.total)
        AND 100 * (len(own.spellings) + len(other.spellings)
                   - list_unique(own.spellings || other.spellings))
            >= 80 * greatest(len(own.spellings), len(other.spellings))
    ) > 4
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(frequent.normalised) AS n_removed_lines,
           1 - coalesce(sum(length(frequent.normalised)), 0) / sum(length(lines.normalised)) AS remaining
    FROM lines
    LEFT JOIN frequent
        ON frequent.source IS NOT DISTINCT FROM lines.source AND frequent.normalised = lines.normalised
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND coalesce(remaining, 1.0) >= 0.5 AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines,
       coalesce(remaining, 1.0) AS share_left
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN line_counts USING (doc_id)
