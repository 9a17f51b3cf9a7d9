"""The batch ETL, the measures and the report datasets."""
