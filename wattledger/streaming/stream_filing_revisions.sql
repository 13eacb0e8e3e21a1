SELECT f.filer_id, f.report_year, file_id, published_at, count(*) AS facts,
    count(*) - count(start_date) AS instant_facts,
    count(DISTINCT concept) AS concepts
FROM extract_filing_facts f JOIN source_files USING (file_id)
GROUP BY ALL
