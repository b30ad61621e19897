"""Writers: versioned publishing with atomic commit markers, JSON Lines and JDBC exports."""
