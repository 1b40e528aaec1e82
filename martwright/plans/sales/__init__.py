"""Store sales: change data capture (CDC) from a staging table into an enriched final table."""
