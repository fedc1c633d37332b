"""Sources and sinks: declared landing schemas, table stores, broker decoding."""
