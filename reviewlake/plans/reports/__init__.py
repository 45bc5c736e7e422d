"""Market reports and data profiling for the source exports."""
