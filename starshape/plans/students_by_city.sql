-- students_by_city: reference result in DuckDB SQL over the warehouse tables.
SELECT strip_accents(lower(trim(nfc_normalize(city)))) AS city_key, count(*) AS students,
       count(DISTINCT city) AS spellings
FROM students GROUP BY strip_accents(lower(trim(nfc_normalize(city))))
