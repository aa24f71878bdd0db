"""Table schemas, loaders, versioned publishing, ingestion and layouts."""
