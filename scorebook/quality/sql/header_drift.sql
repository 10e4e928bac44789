-- uses: parsed_files
SELECT file_path, kind,
    coalesce(array_to_string(list_sort([name FOR name IN usual_header IF name NOT IN header]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([name FOR name IN header IF name NOT IN usual_header])), ','), '')
        AS unknown_columns
FROM parsed_files
WHERE header <> usual_header
