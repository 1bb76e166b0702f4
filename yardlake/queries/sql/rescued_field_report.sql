-- uses: rescued_members
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date, field_name, reason,
    count(*) AS line_count,
    count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file
FROM rescued_members
GROUP BY ALL
