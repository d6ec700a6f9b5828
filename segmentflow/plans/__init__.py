"""Reports and jobs: operators wired to the raw tables in a folder."""
