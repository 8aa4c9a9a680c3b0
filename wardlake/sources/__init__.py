"""Raw table readers, CSV ingest, the stored-table lakehouse and review exports."""
