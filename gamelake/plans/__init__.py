"""End-to-end jobs: read the raw tables from a folder, run operators, and
return (or write) the results."""
