"""Annual utility survey data: sales, customer-sited capacity, programs and balancing authorities."""
