SELECT source_file, line_no, (len(fields) - len(names))::INT AS surplus_fields,
       nullif(fields[list_position(names, 'review_id')], '') AS review_id,
       (names[-2] = 'review_body' AND names[-1] = 'review_date'
        AND regexp_full_match(fields[list_position(names, 'star_rating')], '[1-5]')
        AND regexp_full_match(fields[-1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(fields[-1] AS DATE) >= DATE '0001-01-01') IS TRUE AS repaired,
       CASE WHEN repaired THEN array_to_string(fields[list_position(names, 'review_body'):-2], ' ') END AS review_body,
       CASE WHEN repaired THEN try_cast(fields[-1] AS DATE) END AS review_date
FROM {{split_lines}}
WHERE is_later AND len(fields) > len(names)
