"""County-level service territories and geometries for utilities, balancing authorities and demand respondents."""
