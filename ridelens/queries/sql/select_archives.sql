-- Device files whose names date them in May 2026 or within two days of it.
SELECT file_name, file_date, octet_length(zip_bytes)::BIGINT AS size_bytes
FROM (
    SELECT *, try_strptime('20' || regexp_extract(file_name, '([0-9]{6})\.txt\.zip$', 1), '%Y%m%d')::DATE AS file_date
    FROM bus_archives
)
WHERE file_date BETWEEN DATE '2026-04-29' AND DATE '2026-06-02'
