"""DataFrame -> DataFrame operators over whole cohorts."""
