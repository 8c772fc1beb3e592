"""Sources: message topics, landed files and archives, catalog and JDBC tables."""
