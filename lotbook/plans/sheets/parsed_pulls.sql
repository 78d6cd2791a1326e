-- Distinct pulls; sheet is null unless the pull is usable.
SELECT * EXCLUDE (body),
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS response,
    CASE WHEN json_type(response, '$.values') = 'ARRAY'
        AND list_distinct(json_type(response, '$.values[*]')) = ['ARRAY']
        THEN json_extract(response, '$.values[*]') END AS sheet
FROM (SELECT DISTINCT * FROM sheet_pulls)
