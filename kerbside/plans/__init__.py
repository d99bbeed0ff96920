"""Plans: whole queries and path-to-path jobs composed from the operators."""
