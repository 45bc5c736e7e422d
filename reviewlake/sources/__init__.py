"""Data sources and sinks: the CRM exports and the tables that the jobs maintain."""
