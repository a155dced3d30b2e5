-- Every delivered line split into fields, beside its file's header.
SELECT *, string_split(line_text, chr(9)) AS fields, string_split(header, chr(9)) AS names,
       is_later AND NOT regexp_full_match(line_text, '[ \t]*') AS is_record
FROM (
    SELECT *, first_value(line_text) OVER in_file AS header, row_number() OVER in_file > 1 AS is_later
    FROM raw_lines
    WINDOW in_file AS (PARTITION BY source_file ORDER BY line_no)
)
