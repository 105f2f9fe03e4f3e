"""Data sources and sinks: tables, the archive service, message logs and stores."""
