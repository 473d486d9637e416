SELECT * FROM series_entries WHERE age <= 40
