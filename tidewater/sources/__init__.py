"""Sources: message logs, text lines, keyed collections and JDBC tables."""
