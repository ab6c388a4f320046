-- uses: labelled_visits
SELECT * FROM labelled_visits WHERE direction = 'Inbound' AND hour IN (8, 9)
