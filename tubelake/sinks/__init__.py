"""Writers for the document lake and the Parquet warehouse."""
