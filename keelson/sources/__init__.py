"""Where rows come from and go to: Parquet tables, topic archives, JDBC and cell stores."""
