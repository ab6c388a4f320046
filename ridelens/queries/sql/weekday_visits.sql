-- uses: labelled_visits
SELECT * FROM labelled_visits WHERE isodow(event_date) <= 5
