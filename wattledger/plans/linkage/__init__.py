"""Record linkage for filed plants, which have no ID: linking across years and matching to the registry."""
