SELECT target_table, file_name,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome = 'rejected') AS rejected_rows,
       count(*) FILTER (outcome = 'skipped') AS skipped_lines
FROM $checked_csv_lines
GROUP BY ALL
