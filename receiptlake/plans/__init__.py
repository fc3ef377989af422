"""Plans: the load, the business reports and the validation checks."""
