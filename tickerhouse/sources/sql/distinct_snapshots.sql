SELECT DISTINCT
    CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END AS "\0"
FROM company_info
