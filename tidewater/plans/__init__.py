"""End-to-end jobs, one module per domain; each ``*_sql`` sibling states their results in SQL."""
