SELECT plant_id, generator_id, report_year, owner_id, unnest(['owned', 'total']) AS ownership_type,
    unnest([fraction, 1]) AS fraction_owned
FROM generator_owners
