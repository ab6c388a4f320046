WITH parts AS (
    SELECT row_id, event_date, side,
           unnest(regexp_extract(upper(text), '^ *([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?( AM| PM)? *$',
                                 ['hh', 'mm', 'ss', 'half']))
    FROM visit_exports UNPIVOT INCLUDE NULLS (text FOR side IN (arrival_text, departure_text))
), moments AS (
    SELECT row_id, side, try_cast(hh AS INTEGER) AS h, event_date + to_seconds(
               CASE WHEN coalesce(half, '') = '' AND h < 24 THEN h
                    WHEN half = ' AM' AND h BETWEEN 1 AND 12 THEN h % 12
                    WHEN half = ' PM' AND h BETWEEN 1 AND 12 THEN h % 12 + 12 END * 3600
               + try_cast(mm AS INTEGER) * 60 + coalesce(try_cast(ss AS INTEGER), 0)) AS moment
    FROM parts
)
SELECT row_id, max(moment) FILTER (side = 'arrival_text') AS arrival_ts,
       max(moment) FILTER (side = 'departure_text') AS departure_ts,
       date_diff('second', arrival_ts, departure_ts)::INTEGER AS dwell_sec
FROM moments
GROUP BY row_id
