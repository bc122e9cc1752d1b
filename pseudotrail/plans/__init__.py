"""Pipeline stages, the whole run, and one job per published table."""
