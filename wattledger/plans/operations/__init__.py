"""Monthly operations: generation, fuel consumption, fuel deliveries and fuel prices."""
