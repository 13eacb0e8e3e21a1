"""Generator economics: utilization, heat rates, and fuel and plant costs."""
