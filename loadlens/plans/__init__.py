"""Jobs that persist: ingest into stores, incremental refresh and exports."""
