"""Raw data ingestion: quarantine, validation, inventory, schema drift and compaction."""
