"""Writers: per-keyword topic logs, SQL tables over JDBC, and keyed file tables."""
