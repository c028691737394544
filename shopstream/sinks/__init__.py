"""Writers: CSV files, the serving tables and the sales topic."""
