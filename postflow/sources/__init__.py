"""Sources and sinks: topic, landing files, tables and JDBC."""
