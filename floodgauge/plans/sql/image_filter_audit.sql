SELECT lower(regexp_extract(path, '\.([A-Za-z0-9]{1,5})$', 1)) AS extension,
       count(*) FILTER (NOT counted) AS dropped,
       count(*) FILTER (counted) AS kept
FROM dated_events
WHERE url IS NOT NULL
GROUP BY ALL
