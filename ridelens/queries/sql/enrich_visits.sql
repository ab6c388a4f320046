-- uses: labelled_visits
SELECT route, bus_id, event_date, visit_seq, run_id, stop_id, stop_name, direction,
       event_date + to_seconds(arrival) AS arrival_ts, dayname(event_date) AS weekday,
       (isodow(event_date) - 1)::INTEGER AS weekday_num, bucket, (arrival // 1800) / 2 AS time_bin,
       hour // 6 AS daypart, boardings - alightings AS net
FROM labelled_visits LEFT JOIN stop_inventory USING (stop_id)
