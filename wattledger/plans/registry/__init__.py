"""The asset registry: plants, generators, boilers, owners, units and monitored stacks."""
