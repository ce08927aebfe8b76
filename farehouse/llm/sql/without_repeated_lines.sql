WITH split AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
),
lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(
               translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           )) AS words
    FROM split
),
members AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
repeated AS (
    SELECT DISTINCT later.place
    FROM members AS later JOIN members AS earlier USING (word)
    WHERE earlier.place < later.place AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (repeated.place IS NULL), left(any_value(text), 0))
           AS text,
       count(repeated.place) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeated ON repeated.place = lines.place
GROUP BY doc_id
