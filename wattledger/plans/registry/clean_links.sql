SELECT * REPLACE (clean_id(generator_id) AS generator_id, clean_id(boiler_id) AS boiler_id,
    clean_id(stack_id) AS stack_id)
FROM generator_links
