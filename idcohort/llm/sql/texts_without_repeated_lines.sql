-- For unique IDs: a line goes if it is not new, a blank one if it is inside a pair that is not new.
WITH split AS (
    SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, (generate_subscripts(lines, 1) - 1)::INT AS number,
           trim(unnest(lines), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM split
), pairs AS (
    SELECT *, lead(line) OVER in_text AS next, lead(number) OVER in_text AS next_number
    FROM lines WHERE line <> ''
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
), copies AS (
    SELECT doc_id, number, next_number,
           row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS later_line,
           next NOTNULL
               AND row_number() OVER (PARTITION BY line, next ORDER BY doc_id, number) > 1 AS later_pair
    FROM pairs
), removed AS (
    SELECT doc_id, list(number ORDER BY number) AS numbers
    FROM (SELECT DISTINCT doc_id,
                 unnest(generate_series(number, if(later_pair, next_number, number)))::INT AS number
          FROM copies WHERE later_line)
    GROUP BY doc_id
)
SELECT doc_id,
       if(numbers ISNULL, text, coalesce(array_to_string(
           list_filter(lines, lambda line, place: NOT list_contains(numbers, place - 1)), chr(10)), '')) AS text,
       coalesce(numbers, []) AS removed_lines,
       coalesce(len(numbers), 0)::INT AS n_removed_lines
FROM split LEFT JOIN removed USING (doc_id)
