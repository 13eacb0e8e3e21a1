SELECT * FROM allocate_generation JOIN allocate_fuel
    USING (plant_id, generator_id, report_date, energy_source, prime_mover)
