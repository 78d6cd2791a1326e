-- uses: row_cells
WITH records AS (
    SELECT sell_datetime AS serial_text, count(*) AS cells,
        try_cast(
            regexp_extract(serial_text, '^[ \t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t-\r]*$', 1)
            AS DECIMAL(26, 18)
        ) AS serial
    FROM row_cells
    GROUP BY sell_datetime
)
SELECT serial_text, cells,
    CASE WHEN trunc(serial) BETWEEN -693593 AND 2958465 THEN DATE '1899-12-30' + trunc(serial)::INT END AS as_date,
    CASE WHEN serial_text > '0' AND serial < 2958466
        THEN TIMESTAMP '1899-12-30' + to_microseconds(round(serial * 86400000000)::BIGINT)
        ELSE TIMESTAMP '1970-01-01' END AS as_timestamp
FROM records
