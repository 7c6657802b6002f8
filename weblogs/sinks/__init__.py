"""Writers for the date-partitioned tables and for text exports."""
