"""Table definitions, plus readers and writers for files, stores and JDBC."""
